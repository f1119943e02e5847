-- requires: _cost_lines, _visits_clean
SELECT shift_id, COUNT(*) AS lines,
  CAST(round_even(SUM(CAST(row_cost AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_cost,
  arg_min(helper_id, shift_cost_line_id) FILTER (WHERE helper_id IS NOT NULL) AS helper_id
FROM _cost_lines
WHERE shift_id IS NOT NULL
  AND shift_id NOT IN (SELECT shift_id FROM _visits_clean WHERE shift_id IS NOT NULL)
GROUP BY shift_id
