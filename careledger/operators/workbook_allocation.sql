-- requires: hours_only_gl_allocation, single_group_allocation, mixed_group_allocation, no_priority_allocation
SELECT shift_id, total_cost, allocated_cost, class_name, class_group, gl_account,
       NULL::DOUBLE AS amount, NULL::BIGINT AS shift_cost_line_id FROM hours_only_gl_allocation
UNION ALL
SELECT shift_id, total_cost, allocated_cost, class_name, class_group, gl_account, NULL, NULL
FROM single_group_allocation
UNION ALL
SELECT shift_id, NULL, allocated_cost, class_name, class_group, gl_account, amount, shift_cost_line_id
FROM mixed_group_allocation
UNION ALL
SELECT shift_id, NULL, allocated_cost, class_name, class_group, gl_account, amount, shift_cost_line_id
FROM no_priority_allocation
