-- requires: _allocation_status, _feed_helper_cost
SELECT s.visit_id, s.helper_id,
  CAST(round_even(CAST(CAST(COALESCE(c.hc, 0) AS DOUBLE) AS DECIMAL(38,10)), 2) AS DOUBLE) AS helper_cost,
  s.helper_hours,
  CAST(round_even(CAST(CASE WHEN s.allocation_ok
       THEN CAST(COALESCE(c.hc, 0) AS DOUBLE) * (COALESCE(s.actual_hours, 0.0) / s.helper_hours) * 1.2075
       ELSE 0.0 END AS DECIMAL(38,10)), 2) AS DOUBLE) AS visit_cost_allocated,
  'helper_hours_weighted' AS allocation_method
FROM _allocation_status s LEFT JOIN _feed_helper_cost c ON c.helper_id = s.helper_id
