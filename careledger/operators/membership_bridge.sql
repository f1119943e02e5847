-- requires: _visits_clean
SELECT shift_id, helper_id, membership_community_name, scheme,
  custom_scheme AS membership_custom_funding_scheme_name,
  COUNT(visit_id) AS visits_in_combo,
  CAST(SUM(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS revenue_in_combo,
  CAST(SUM(CAST(COALESCE(projected_hours, 0.0) AS DECIMAL(38,10))) AS DOUBLE) AS projected_hours_in_combo,
  CAST(SUM(CAST(COALESCE(actual_hours, 0.0) AS DECIMAL(38,10))) AS DOUBLE) AS actual_hours_in_combo
FROM _visits_clean WHERE shift_id IS NOT NULL
GROUP BY shift_id, helper_id, membership_community_name, scheme, custom_scheme
