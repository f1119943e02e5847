-- requires: gl_cost_per_shift, class_hour_shares
SELECT g.shift_id, g.gl_account, s.class_name, s.class_group, g.total_cost,
  CASE WHEN s.shift_id IS NOT NULL
       THEN CAST(round_even(CAST(g.total_cost * s.share AS DECIMAL(38,10)), 2) AS DOUBLE)
       ELSE g.total_cost END AS allocated_cost
FROM gl_cost_per_shift g LEFT JOIN class_hour_shares s ON s.shift_id = g.shift_id
WHERE g.gl_account IN ('50007 - Direct Wages - Broken Shift Allowance',
  '50008 - Direct Wages - Minimum 2 hour Allowance', '50012 - Direct Wages - Travel',
  '50013 - Direct Wages - Other Allowances')
