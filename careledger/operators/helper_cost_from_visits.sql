-- requires: _priced, _feed
SELECT p.helper_id, COUNT(*) AS shifts,
  CAST(round_even(SUM(CAST(f.total_cost AS DECIMAL(38,10))), 2) AS DOUBLE) AS helper_cost
FROM (SELECT DISTINCT helper_id, shift_id FROM _priced
      WHERE helper_id IS NOT NULL AND shift_id IS NOT NULL) p
JOIN _feed f ON f.shift_id = p.shift_id
GROUP BY p.helper_id
