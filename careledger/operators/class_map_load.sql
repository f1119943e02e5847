SELECT rate_key, class_name FROM (
  SELECT *, row_number() OVER (PARTITION BY rate_key ORDER BY ord) AS rn FROM (
    SELECT class_name, ord,
      CASE WHEN s IS NULL OR s = '' THEN NULL
           WHEN regexp_matches(s, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
             THEN COALESCE(rtrim(rtrim(CAST(TRY_CAST(s AS DECIMAL(38,12)) AS VARCHAR), '0'), '.'), s)
           ELSE s END AS rate_key
    FROM (SELECT regexp_replace(visit_rate, '^\s+|\s+$', '', 'g') AS s, class_name,
                 row_number() OVER () AS ord FROM rate_classes)
  ) WHERE rate_key IS NOT NULL
) WHERE rn = 1
