SELECT wb_key, CASE WHEN class_name = '#N/A' THEN NULL ELSE class_name END AS class_name FROM (
  SELECT *, row_number() OVER (PARTITION BY wb_key ORDER BY ord) AS rn FROM (
    SELECT COALESCE(regexp_replace(visit_rate, '^\s+|\s+$', '', 'g'), '') AS wb_key, class_name,
           row_number() OVER () AS ord FROM rate_classes))
WHERE rn = 1
