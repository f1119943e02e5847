-- requires: _feed
SELECT shift_id, helper_id, revenue, total_cost, base_cost_without_allowances_vehicle_cost,
  allowance_cost_total, travel_allowance_cost, other_allowance_cost, vehicle_cost, profit, margin,
  margin_pct, visit_count, projected_hours, actual_hours
FROM _feed
