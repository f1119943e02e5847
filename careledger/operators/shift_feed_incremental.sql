-- requires: shift_feed
SELECT shift_id, helper_id, revenue, total_cost, profit, margin, visit_count FROM shift_feed
