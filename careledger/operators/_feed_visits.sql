-- requires: _priced
SELECT shift_id,
  arg_min(helper_id, visit_id) FILTER (WHERE helper_id IS NOT NULL) AS helper_id,
  SUM(CAST(priced_price AS DECIMAL(38,10))) AS rev,
  COUNT(visit_id) AS visit_count,
  SUM(CAST(COALESCE(actual_hours, 0.0) AS DECIMAL(38,10))) AS ah,
  SUM(CAST(COALESCE(projected_hours, 0.0) AS DECIMAL(38,10))) AS ph,
  COUNT(DISTINCT membership_community_name) AS community_count,
  COUNT(DISTINCT scheme) AS scheme_count,
  MIN(visit_scheduled_start_time) AS first_start
FROM _priced WHERE shift_id IS NOT NULL GROUP BY shift_id
