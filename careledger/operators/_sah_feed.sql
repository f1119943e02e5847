-- requires: _pkg_visits, _feed_costs
SELECT v.shift_id, v.helper_id,
  CAST(round_even(v.rev, 2) AS DOUBLE) AS revenue,
  CAST(round_even(COALESCE(c.total, 0), 2) AS DOUBLE) AS total_cost,
  CAST(round_even(v.rev - COALESCE(c.total, 0), 2) AS DOUBLE) AS profit,
  CAST(round_even(CAST(CASE WHEN v.rev > 0 THEN CAST(v.rev - COALESCE(c.total, 0) AS DOUBLE) / CAST(v.rev AS DOUBLE) END
                       AS DECIMAL(38,10)), 6) AS DOUBLE) AS margin,
  CAST(round_even(CAST(CASE WHEN v.rev > 0 THEN CAST(v.rev - COALESCE(c.total, 0) AS DOUBLE) / CAST(v.rev AS DOUBLE) * 100 END
                       AS DECIMAL(38,10)), 2) AS DOUBLE) AS margin_pct,
  v.visit_count,
  CAST(round_even(v.ah, 6) AS DOUBLE) AS actual_hours
FROM (SELECT shift_id, arg_min(helper_id, visit_id) FILTER (WHERE helper_id IS NOT NULL) AS helper_id,
        SUM(CAST(price AS DECIMAL(38,10))) AS rev, COUNT(visit_id) AS visit_count,
        SUM(CAST(COALESCE(actual_hours, 0.0) AS DECIMAL(38,10))) AS ah
      FROM _pkg_visits GROUP BY shift_id) v
LEFT JOIN _feed_costs c ON c.shift_id = v.shift_id
