-- requires: _priced, _feed
SELECT p.helper_id, SUM(CAST(COALESCE(p.actual_hours, 0.0) AS DECIMAL(38,10))) AS hh
FROM _priced p JOIN _feed f ON f.shift_id = p.shift_id
WHERE p.helper_id IS NOT NULL GROUP BY p.helper_id
