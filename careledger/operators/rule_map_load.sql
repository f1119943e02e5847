SELECT rule_key, gl_account,
  COALESCE(
    CASE WHEN regexp_matches(regexp_replace(gl_account, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
         THEN CAST(round_even(TRY_CAST(regexp_replace(gl_account, '^\s+|\s+$', '', 'g') AS DOUBLE), 0) AS INTEGER) END,
    TRY_CAST(NULLIF(regexp_extract(gl_account, '\b(500\d{2})\b', 1), '') AS INTEGER)) AS gl_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY rule_key ORDER BY ord) AS rn FROM (
    SELECT regexp_replace(rule_name, '^\s+|\s+$', '', 'g') AS rule_key, gl_account,
           row_number() OVER () AS ord FROM rule_accounts)
  WHERE rule_key IS NOT NULL AND rule_key <> ''
) WHERE rn = 1
