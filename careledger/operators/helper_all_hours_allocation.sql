-- requires: _allocation_status, _feed_helper_cost, _priced
SELECT s.visit_id, s.helper_id,
  CAST(round_even(CAST(CAST(COALESCE(c.hc, 0) AS DOUBLE) AS DECIMAL(38,10)), 2) AS DOUBLE) AS helper_cost,
  CAST(COALESCE(a.ah, 0) AS DOUBLE) AS helper_hours,
  CAST(round_even(CAST(CASE WHEN s.helper_id IS NOT NULL AND s.in_feed AND COALESCE(a.ah, 0) > 0
       THEN CAST(COALESCE(c.hc, 0) AS DOUBLE) * (COALESCE(s.actual_hours, 0.0) / CAST(a.ah AS DOUBLE)) * 1.2075
       ELSE 0.0 END AS DECIMAL(38,10)), 2) AS DOUBLE) AS visit_cost_allocated
FROM _allocation_status s
LEFT JOIN _feed_helper_cost c ON c.helper_id = s.helper_id
LEFT JOIN (SELECT helper_id, SUM(CAST(COALESCE(actual_hours, 0.0) AS DECIMAL(38,10))) AS ah
           FROM _priced WHERE helper_id IS NOT NULL GROUP BY helper_id) a ON a.helper_id = s.helper_id
