-- requires: _cost_lines, _wb_rule_map
SELECT l.shift_cost_line_id, TRY_CAST(l.shift_id AS BIGINT) AS shift_id, m.gl_account, l.rate_value,
       l.rate_value * l.units AS amount
FROM _cost_lines l LEFT JOIN _wb_rule_map m ON l.rule_name IS NOT DISTINCT FROM m.rule_name
