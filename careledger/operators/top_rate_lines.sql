-- requires: _wb_lines, shift_phase
SELECT shift_cost_line_id, shift_id, gl_account, rate_value, amount,
  CASE WHEN rate_value = MAX(rate_value) OVER (PARTITION BY shift_id, gl_account) THEN 'Group 12'
       ELSE 'Other groups' END AS line_type
FROM _wb_lines
WHERE gl_account IN ('50001 - Direct Wages - General', '50010 - Direct Wages - Overtime',
  '50011 - Direct Wages - Public Holiday')
  AND shift_id IN (SELECT shift_id FROM shift_phase WHERE phase = 'Phase 2')
