-- requires: _visits_clean, class_map_load
SELECT v.*, m.class_name, m.rate_key IS NOT NULL AS mapped, k.rate_key
FROM (SELECT *,
        CASE WHEN s IS NULL OR s = '' THEN NULL
             WHEN regexp_matches(s, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
               THEN COALESCE(rtrim(rtrim(CAST(TRY_CAST(s AS DECIMAL(38,12)) AS VARCHAR), '0'), '.'), s)
             ELSE s END AS rate_key
      FROM (SELECT visit_id AS k_visit_id, regexp_replace(visit_rate, '^\s+|\s+$', '', 'g') AS s FROM _visits_clean)) k
JOIN _visits_clean v ON v.visit_id = k.k_visit_id
LEFT JOIN class_map_load m ON m.rate_key = k.rate_key
