-- requires: _visits_clean, _cost_lines, _feed
SELECT
  (SELECT COUNT(*) FROM _visits_clean WHERE shift_id IS NULL) AS visits_without_shift,
  (SELECT COUNT(*) FROM _cost_lines WHERE shift_id IS NULL) AS lines_without_shift,
  CAST(round_even(lt, 2) AS DOUBLE) AS line_total,
  CAST(round_even(ft, 2) AS DOUBLE) AS feed_total,
  CAST(round_even(lt - ft, 2) AS DOUBLE) AS difference,
  CAST(round_even(ex, 2) AS DOUBLE) AS excluded_cost
FROM (SELECT
  COALESCE(SUM(CAST(row_cost AS DECIMAL(38,10))) FILTER (WHERE shift_id IN (SELECT shift_id FROM _feed)), 0) AS lt,
  COALESCE(SUM(CAST(row_cost AS DECIMAL(38,10))) FILTER (WHERE shift_id IS NULL OR shift_id NOT IN (SELECT shift_id FROM _feed)), 0) AS ex,
  (SELECT COALESCE(SUM(CAST(total_cost AS DECIMAL(38,10))), 0) FROM _feed) AS ft
  FROM _cost_lines)
