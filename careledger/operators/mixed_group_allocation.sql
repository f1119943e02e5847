-- requires: top_rate_lines, class_hour_shares
SELECT shift_cost_line_id, shift_id, gl_account, class_name, class_group, amount,
  CASE WHEN d <> 0 THEN CAST(round_even(CAST(amount * (share / d) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS allocated_cost
FROM (SELECT t.shift_cost_line_id, t.shift_id, t.gl_account, s.class_name, s.class_group, t.amount, s.share,
        SUM(s.share) OVER (PARTITION BY t.shift_id, t.gl_account, t.line_type) AS d
      FROM top_rate_lines t JOIN class_hour_shares s
        ON s.shift_id = t.shift_id
       AND ((t.line_type = 'Group 12' AND s.class_group = '12')
         OR (t.line_type = 'Other groups' AND s.class_group <> '12')))
