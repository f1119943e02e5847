-- requires: _visits_clean
SELECT CAST(date_trunc('month', visit_scheduled_start_time) AS DATE) AS month,
  COUNT(*) AS visits,
  COUNT(*) FILTER (WHERE lag > 7) AS late_visits,
  MAX(lag) AS max_lag_days,
  CAST(round_even(COALESCE(SUM(CAST(price AS DECIMAL(38,10))) FILTER (WHERE lag > 7), 0), 2) AS DOUBLE) AS late_price
FROM (SELECT *, (epoch_us(exported_at) - epoch_us(visit_scheduled_end_time)) / (86400.0 * 1e6) AS lag
      FROM _visits_clean)
GROUP BY 1
