SELECT
  visit_id,
  CASE
    WHEN regexp_replace(visit_shift_id, '^\s+|\s+$', '', 'g') IS NULL
      OR regexp_replace(visit_shift_id, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'None', '<NA>') THEN NULL
    WHEN regexp_matches(regexp_replace(visit_shift_id, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0*)?$')
      THEN CAST(CAST(regexp_replace(regexp_replace(visit_shift_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS DECIMAL(38,0)) AS VARCHAR)
    ELSE regexp_replace(visit_shift_id, '^\s+|\s+$', '', 'g')
  END AS shift_id,
  CASE
    WHEN regexp_replace(helper_id, '^\s+|\s+$', '', 'g') IS NULL
      OR regexp_replace(helper_id, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'None', '<NA>') THEN NULL
    WHEN regexp_matches(regexp_replace(helper_id, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.0*)?$')
      THEN CAST(CAST(regexp_replace(regexp_replace(helper_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS DECIMAL(38,0)) AS VARCHAR)
    ELSE regexp_replace(helper_id, '^\s+|\s+$', '', 'g')
  END AS helper_id,
  NULLIF(regexp_replace(membership_uuid, '^\s+|\s+$', '', 'g'), '') AS membership_uuid,
  NULLIF(regexp_replace(membership_community_name, '^\s+|\s+$', '', 'g'), '') AS membership_community_name,
  lower(regexp_replace(membership_funding_scheme, '^\s+|\s+$', '', 'g')) AS scheme,
  NULLIF(regexp_replace(membership_custom_funding_scheme_name, '^\s+|\s+$', '', 'g'), '') AS custom_scheme,
  NULLIF(regexp_replace(membership_id, '^\s+|\s+$', '', 'g'), '') AS membership_key,
  membership_name,
  membership_funding_scheme,
  visit_rate,
  COALESCE(visit_projected_price, 0.0) AS price,
  actual_visit_hours AS actual_hours,
  projected_visit_hours AS projected_hours,
  visit_scheduled_start_time,
  visit_scheduled_end_time,
  exported_at,
  helper_region
FROM (SELECT DISTINCT ON (visit_id) * FROM visits)
