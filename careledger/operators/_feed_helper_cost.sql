-- requires: _feed
SELECT helper_id, SUM(CAST(total_cost AS DECIMAL(38,10))) AS hc
FROM _feed WHERE helper_id IS NOT NULL GROUP BY helper_id
