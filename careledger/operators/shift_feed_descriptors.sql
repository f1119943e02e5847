-- requires: _feed
SELECT shift_id, employee_id, helper_name, helper_region, employee_type, shift_date, shift_start,
  shift_end, community_count, community_count > 1 AS has_multiple_community,
  scheme_count, scheme_count > 1 AS has_multiple_scheme
FROM _feed
