-- requires: _feed_visits, _feed_costs
SELECT v.shift_id, v.helper_id,
  CAST(round_even(v.rev, 2) AS DOUBLE) AS revenue,
  CAST(round_even(COALESCE(c.total, 0), 2) AS DOUBLE) AS total_cost,
  CAST(round_even(COALESCE(c.total, 0) - COALESCE(c.allowance, 0) - COALESCE(c.vehicle_cost, 0), 2) AS DOUBLE)
    AS base_cost_without_allowances_vehicle_cost,
  CAST(round_even(COALESCE(c.allowance, 0), 2) AS DOUBLE) AS allowance_cost_total,
  CAST(round_even(COALESCE(c.travel_allow, 0), 2) AS DOUBLE) AS travel_allowance_cost,
  CAST(round_even(COALESCE(c.other_allow, 0), 2) AS DOUBLE) AS other_allowance_cost,
  CAST(round_even(COALESCE(c.vehicle_cost, 0), 2) AS DOUBLE) AS vehicle_cost,
  CAST(round_even(v.rev - COALESCE(c.total, 0), 2) AS DOUBLE) AS profit,
  CAST(round_even(CAST(CASE WHEN v.rev > 0 THEN CAST(v.rev - COALESCE(c.total, 0) AS DOUBLE) / CAST(v.rev AS DOUBLE) END
                       AS DECIMAL(38,10)), 6) AS DOUBLE) AS margin,
  CAST(round_even(CAST(CASE WHEN v.rev > 0 THEN CAST(v.rev - COALESCE(c.total, 0) AS DOUBLE) / CAST(v.rev AS DOUBLE) * 100 END
                       AS DECIMAL(38,10)), 2) AS DOUBLE) AS margin_pct,
  v.visit_count,
  CAST(round_even(v.ph, 6) AS DOUBLE) AS projected_hours,
  CAST(round_even(v.ah, 6) AS DOUBLE) AS actual_hours,
  v.rev AS unrounded_revenue,
  COALESCE(c.cost_line_count, 0) AS cost_line_count,
  v.community_count, v.scheme_count, v.first_start,
  COALESCE(c.has_vehicle_cost_lines, false) AS has_vehicle_cost_lines,
  COALESCE(c.has_overtime, false) AS has_overtime, COALESCE(c.is_weekend, false) AS is_weekend,
  COALESCE(c.is_public_holiday, false) AS is_public_holiday, COALESCE(c.is_afternoon, false) AS is_afternoon,
  COALESCE(c.is_night, false) AS is_night, COALESCE(c.is_broken_shift, false) AS is_broken_shift,
  COALESCE(c.is_casual_loading, false) AS is_casual_loading,
  COALESCE(c.is_minimum_shift_length, false) AS is_minimum_shift_length,
  COALESCE(c.has_allowance, false) AS has_allowance,
  COALESCE(c.has_travel_allowance, false) AS has_travel_allowance,
  COALESCE(c.has_other_allowance, false) AS has_other_allowance,
  c.gl_accounts, c.employee_id, c.helper_name, c.helper_region, c.employee_type,
  c.shift_date, c.shift_start, c.shift_end
FROM _feed_visits v LEFT JOIN _feed_costs c ON c.shift_id = v.shift_id
