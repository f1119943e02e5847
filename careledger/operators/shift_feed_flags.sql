-- requires: _feed
SELECT shift_id, has_vehicle_cost_lines, has_overtime, is_weekend, is_public_holiday, is_afternoon,
  is_night, is_broken_shift, is_casual_loading, is_minimum_shift_length, has_allowance,
  has_travel_allowance, has_other_allowance, gl_accounts
FROM _feed
