-- requires: _wb_lines
SELECT shift_id, gl_account, CAST(SUM(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total_cost, COUNT(*) AS lines
FROM _wb_lines
WHERE gl_account IN ('50001 - Direct Wages - General', '50007 - Direct Wages - Broken Shift Allowance',
  '50008 - Direct Wages - Minimum 2 hour Allowance', '50010 - Direct Wages - Overtime',
  '50011 - Direct Wages - Public Holiday', '50012 - Direct Wages - Travel',
  '50013 - Direct Wages - Other Allowances')
GROUP BY shift_id, gl_account
