-- requires: _priced
SELECT scheme, CAST(date_trunc('month', visit_scheduled_start_time) AS DATE) AS month,
  COUNT(visit_id) AS visits,
  CAST(round_even(SUM(CAST(priced_price AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue,
  CAST(round_even(SUM(CAST(COALESCE(actual_hours, 0.0) AS DECIMAL(38,10))), 6) AS DOUBLE) AS hours
FROM _priced GROUP BY 1, 2
