-- requires: top_rate_lines, class_hour_shares, shift_phase
SELECT t.shift_cost_line_id, t.shift_id, t.gl_account, s.class_name, s.class_group, t.amount,
  CAST(round_even(CAST(t.amount * s.share AS DECIMAL(38,10)), 2) AS DOUBLE) AS allocated_cost
FROM top_rate_lines t
JOIN shift_phase p ON p.shift_id = t.shift_id AND NOT p.has_group_12
JOIN class_hour_shares s ON s.shift_id = t.shift_id
