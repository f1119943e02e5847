SELECT rule_name, gl_account FROM (
  SELECT *, row_number() OVER (PARTITION BY rule_name ORDER BY ord) AS rn FROM (
    SELECT rule_name, gl_account, row_number() OVER () AS ord FROM rule_accounts))
WHERE rn = 1
