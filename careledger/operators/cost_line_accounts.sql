-- requires: _cost_lines_gl
SELECT shift_cost_line_id, shift_id, rule_name, gl_account, gl_code, rate_value, row_cost,
  shift_id IS NOT NULL AND gl_code IS NOT NULL AND row_cost <> 0 AS allocatable
FROM _cost_lines_gl
