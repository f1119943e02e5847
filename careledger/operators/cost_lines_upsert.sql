-- requires: _cost_lines
SELECT shift_cost_line_id, shift_id, helper_id, rule_name, rate_value, units,
       shift_cost_line_amount, row_cost, shift_updated_at
FROM _cost_lines
