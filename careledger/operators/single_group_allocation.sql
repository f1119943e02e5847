-- requires: gl_cost_per_shift, class_hour_shares, shift_phase
SELECT g.shift_id, g.gl_account, s.class_name, s.class_group, g.total_cost,
  CAST(round_even(CAST(g.total_cost * s.share AS DECIMAL(38,10)), 2) AS DOUBLE) AS allocated_cost
FROM gl_cost_per_shift g
JOIN shift_phase p ON p.shift_id = g.shift_id AND p.phase = 'Phase 1'
JOIN class_hour_shares s ON s.shift_id = g.shift_id
WHERE g.gl_account IN ('50001 - Direct Wages - General', '50010 - Direct Wages - Overtime',
  '50011 - Direct Wages - Public Holiday')
