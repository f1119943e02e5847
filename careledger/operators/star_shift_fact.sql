-- requires: _cost_lines, _visits_clean
SELECT COALESCE(v.shift_id, c.shift_id) AS shift_id,
  CAST(round_even(COALESCE(v.rev, 0), 2) AS DOUBLE) AS revenue,
  CAST(round_even(COALESCE(c.total, 0), 2) AS DOUBLE) AS total_cost,
  CAST(round_even(COALESCE(c.allow, 0), 2) AS DOUBLE) AS allowance_cost_total,
  CAST(round_even(COALESCE(c.total, 0) - COALESCE(c.allow, 0), 2) AS DOUBLE) AS base_cost,
  CAST(round_even(COALESCE(v.rev, 0) - COALESCE(c.total, 0), 2) AS DOUBLE) AS profit,
  CAST(round_even(CAST(CASE WHEN COALESCE(v.rev, 0) > 0
       THEN CAST(COALESCE(v.rev, 0) - COALESCE(c.total, 0) AS DOUBLE) / CAST(v.rev AS DOUBLE) END AS DECIMAL(38,10)), 6) AS DOUBLE) AS margin,
  COALESCE(v.visit_count, 0) AS visit_count,
  COALESCE(v.ah, 0.0) AS actual_hours,
  COALESCE(c.n, 0) AS cost_line_count
FROM (SELECT shift_id, SUM(CAST(price AS DECIMAL(38,10))) AS rev, COUNT(visit_id) AS visit_count,
        SUM(COALESCE(actual_hours, 0.0)) AS ah
      FROM _visits_clean WHERE shift_id IS NOT NULL GROUP BY shift_id) v
FULL OUTER JOIN (
  SELECT shift_id, SUM(lc) AS total, SUM(lc) FILTER (WHERE allow) AS allow, COUNT(*) AS n
  FROM (SELECT shift_id, round_even(CAST(row_cost AS DECIMAL(38,10)), 2) AS lc,
          COALESCE(regexp_matches(shift_cost_line_description, '(?i)allowance'), false) AS allow
        FROM _cost_lines WHERE shift_id IS NOT NULL)
  GROUP BY shift_id) c ON c.shift_id = v.shift_id
