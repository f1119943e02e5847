-- requires: _feed
SELECT helper_id, CAST(date_trunc('month', first_start) AS DATE) AS month, COUNT(*) AS shifts,
  CAST(round_even(SUM(CAST(revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue,
  CAST(round_even(SUM(CAST(total_cost AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_cost,
  CAST(round_even(SUM(CAST(profit AS DECIMAL(38,10))), 2) AS DOUBLE) AS profit,
  CAST(round_even(CAST(CASE WHEN SUM(CAST(revenue AS DECIMAL(38,10))) > 0
    THEN CAST(SUM(CAST(profit AS DECIMAL(38,10))) AS DOUBLE) / CAST(SUM(CAST(revenue AS DECIMAL(38,10))) AS DOUBLE) END
    AS DECIMAL(38,10)), 6) AS DOUBLE) AS margin
FROM _feed GROUP BY 1, 2
