SELECT
  shift_cost_line_id,
  CASE
    WHEN regexp_replace(shift_id, '^\s+|\s+$', '', 'g') IS NULL
      OR regexp_replace(shift_id, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'None', '<NA>') THEN NULL
    WHEN regexp_matches(regexp_replace(shift_id, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0*)?$')
      THEN CAST(CAST(regexp_replace(regexp_replace(shift_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS DECIMAL(38,0)) AS VARCHAR)
    ELSE regexp_replace(shift_id, '^\s+|\s+$', '', 'g')
  END AS shift_id,
  CASE
    WHEN regexp_replace(helper_id, '^\s+|\s+$', '', 'g') IS NULL
      OR regexp_replace(helper_id, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'None', '<NA>') THEN NULL
    WHEN regexp_matches(regexp_replace(helper_id, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0*)?$')
      THEN CAST(CAST(regexp_replace(regexp_replace(helper_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS DECIMAL(38,0)) AS VARCHAR)
    ELSE regexp_replace(helper_id, '^\s+|\s+$', '', 'g')
  END AS helper_id,
  rule_name,
  CASE WHEN regexp_matches(regexp_replace(translate(rate, '$,', ''), '^\s+|\s+$', '', 'g'),
                           '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
       THEN TRY_CAST(regexp_replace(translate(rate, '$,', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate_value,
  units,
  shift_cost_line_amount,
  COALESCE(shift_cost_line_amount, 0.0) * COALESCE(units, 0.0) AS row_cost,
  shift_updated_at,
  employee_id, helper_name, helper_region, employee_type, shift_date, shift_start, shift_end,
  shift_cost_line_description
FROM shift_costs
QUALIFY row_number() OVER (PARTITION BY shift_cost_line_id ORDER BY shift_updated_at DESC) = 1
