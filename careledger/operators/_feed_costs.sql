-- requires: _cost_lines_gl
SELECT shift_id,
  SUM(CAST(row_cost AS DECIMAL(38,10))) AS total,
  SUM(CAST(row_cost AS DECIMAL(38,10))) FILTER (WHERE allow) AS allowance,
  SUM(CAST(row_cost AS DECIMAL(38,10))) FILTER (WHERE allow AND travel) AS travel_allow,
  SUM(CAST(row_cost AS DECIMAL(38,10))) FILTER (WHERE allow AND NOT travel) AS other_allow,
  SUM(CAST(row_cost AS DECIMAL(38,10))) FILTER (WHERE vehicle) AS vehicle_cost,
  COUNT(*) AS cost_line_count,
  bool_or(vehicle) AS has_vehicle_cost_lines,
  bool_or(COALESCE(regexp_matches(rule_name, '(?i)overtime'), false)) AS has_overtime,
  bool_or(COALESCE(regexp_matches(rule_name, '(?i)saturday|sunday'), false)) AS is_weekend,
  bool_or(COALESCE(regexp_matches(rule_name, '(?i)holiday'), false)) AS is_public_holiday,
  bool_or(COALESCE(regexp_matches(rule_name, '(?i)afternoon'), false)) AS is_afternoon,
  bool_or(COALESCE(regexp_matches(rule_name, '(?i)night'), false)) AS is_night,
  bool_or(COALESCE(regexp_matches(rule_name, '(?i)brokenshift'), false)) AS is_broken_shift,
  bool_or(COALESCE(regexp_matches(rule_name, '(?i)casual\s*loading'), false)) AS is_casual_loading,
  bool_or(COALESCE(regexp_matches(rule_name, '(?i)minimum\s*shift\s*length'), false)) AS is_minimum_shift_length,
  bool_or(allow) AS has_allowance,
  bool_or(allow AND travel) AS has_travel_allowance,
  bool_or(allow AND NOT travel) AS has_other_allowance,
  NULLIF(array_to_string(list_sort(list_distinct(list(gl_account)
    FILTER (WHERE regexp_replace(gl_account, '^\s+|\s+$', '', 'g') <> ''))), ', '), '') AS gl_accounts,
  arg_min(employee_id, shift_cost_line_id) FILTER (WHERE employee_id IS NOT NULL) AS employee_id,
  arg_min(helper_name, shift_cost_line_id) FILTER (WHERE helper_name IS NOT NULL) AS helper_name,
  arg_min(helper_region, shift_cost_line_id) FILTER (WHERE helper_region IS NOT NULL) AS helper_region,
  arg_min(employee_type, shift_cost_line_id) FILTER (WHERE employee_type IS NOT NULL) AS employee_type,
  arg_min(shift_date, shift_cost_line_id) FILTER (WHERE shift_date IS NOT NULL) AS shift_date,
  arg_min(shift_start, shift_cost_line_id) FILTER (WHERE shift_start IS NOT NULL) AS shift_start,
  arg_min(shift_end, shift_cost_line_id) FILTER (WHERE shift_end IS NOT NULL) AS shift_end
FROM (SELECT *,
        COALESCE(regexp_matches(rule_name, '(?i)allowance'), false) AS allow,
        COALESCE(regexp_matches(rule_name, '(?i)travel'), false) AS travel,
        COALESCE(regexp_matches(rule_name, '(?i)vehicle'), false) AS vehicle
      FROM _cost_lines_gl WHERE shift_id IS NOT NULL)
GROUP BY shift_id
