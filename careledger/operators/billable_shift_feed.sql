-- requires: _feed
SELECT shift_id, helper_id, revenue, total_cost, profit, margin, margin_pct, visit_count
FROM _feed WHERE unrounded_revenue > 0 AND cost_line_count > 0
