-- requires: _visits_clean, _wb_class_map
SELECT shift_id, class_name,
  CASE WHEN substr(class_name, 1, 2) IN ('12', '13', '14') THEN substr(class_name, 1, 2) ELSE 'other' END AS class_group,
  class_hours,
  CASE WHEN SUM(class_hours) OVER (PARTITION BY shift_id) <> 0
       THEN class_hours / SUM(class_hours) OVER (PARTITION BY shift_id) ELSE 0.0 END AS share
FROM (SELECT TRY_CAST(v.shift_id AS BIGINT) AS shift_id, m.class_name,
        COALESCE(SUM(v.actual_hours), 0.0) AS class_hours
      FROM _visits_clean v
      LEFT JOIN _wb_class_map m ON m.wb_key = COALESCE(regexp_replace(v.visit_rate, '^\s+|\s+$', '', 'g'), '')
      WHERE TRY_CAST(v.shift_id AS BIGINT) IS NOT NULL
      GROUP BY 1, 2)
