SELECT shift_cost_line_id, shift_updated_at,
  COALESCE(shift_cost_line_amount, 0.0) * COALESCE(units, 0.0) AS row_cost,
  COALESCE(regexp_matches(rule_name, '(?i)allowance'), false) AS is_allowance,
  COALESCE(regexp_matches(rule_name, '(?i)allowance') AND regexp_matches(rule_name, '(?i)travel'), false) AS is_travel_allowance,
  COALESCE(regexp_matches(rule_name, '(?i)vehicle'), false) AS is_vehicle,
  COALESCE(regexp_matches(rule_name, '(?i)overtime'), false) AS is_overtime,
  COALESCE(regexp_matches(rule_name, '(?i)saturday|sunday'), false) AS is_weekend,
  COALESCE(regexp_matches(rule_name, '(?i)holiday'), false) AS is_public_holiday,
  COALESCE(regexp_matches(rule_name, '(?i)night'), false) AS is_night
FROM shift_costs
