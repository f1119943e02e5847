-- requires: _cost_lines, _visits_clean
SELECT l.shift_cost_line_id, l.shift_id, COALESCE(h.vh, l.helper_id) AS helper_id,
  CAST(round_even(CAST(l.row_cost AS DECIMAL(38,10)), 2) AS DOUBLE) AS row_cost,
  COALESCE(regexp_matches(l.shift_cost_line_description, '(?i)allowance'), false) AS is_allowance,
  COALESCE(regexp_matches(l.shift_cost_line_description, '(?i)allowance')
           AND regexp_matches(l.shift_cost_line_description, '(?i)travel'), false) AS is_travel_allowance,
  COALESCE(regexp_matches(l.shift_cost_line_description, '(?i)allowance')
           AND NOT regexp_matches(l.shift_cost_line_description, '(?i)travel'), false) AS is_other_allowance
FROM _cost_lines l
LEFT JOIN (SELECT shift_id, arg_min(helper_id, visit_id) AS vh FROM _visits_clean
           WHERE shift_id IS NOT NULL AND helper_id IS NOT NULL GROUP BY shift_id) h ON h.shift_id = l.shift_id
