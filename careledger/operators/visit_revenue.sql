-- requires: _priced, _wb_class_map
SELECT p.visit_id, p.shift_id, p.scheme, p.priced_price AS price, p.actual_hours, m.class_name,
  CASE WHEN substr(m.class_name, 1, 2) IN ('12', '13', '14') THEN substr(m.class_name, 1, 2) ELSE 'other' END AS class_group
FROM _priced p
LEFT JOIN _wb_class_map m ON m.wb_key = COALESCE(regexp_replace(p.visit_rate, '^\s+|\s+$', '', 'g'), '')
