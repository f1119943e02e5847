-- requires: _wb_lines
SELECT COUNT(amount) AS count, AVG(amount) AS mean, stddev_samp(amount) AS std, MIN(amount) AS min,
  quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75,
  MAX(amount) AS max
FROM _wb_lines WHERE amount IS NOT NULL
