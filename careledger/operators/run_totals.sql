-- requires: _feed
SELECT COUNT(*) AS rows, COUNT(DISTINCT shift_id) AS shifts, COUNT(DISTINCT helper_id) AS helpers,
  CAST(round_even(COALESCE(SUM(CAST(revenue AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS revenue,
  CAST(round_even(COALESCE(SUM(CAST(total_cost AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS total_cost,
  CAST(round_even(COALESCE(SUM(CAST(profit AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS profit
FROM _feed
