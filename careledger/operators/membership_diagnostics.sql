-- requires: membership_bridge
SELECT shift_id, COUNT(*) AS bridge_rows,
  COUNT(DISTINCT membership_community_name) AS community_count,
  COUNT(DISTINCT scheme) AS scheme_count,
  COUNT(DISTINCT membership_custom_funding_scheme_name) AS custom_scheme_count,
  COUNT(DISTINCT membership_community_name) > 1 AS has_multiple_community,
  COUNT(DISTINCT scheme) > 1 AS has_multiple_scheme,
  COUNT(DISTINCT membership_custom_funding_scheme_name) > 1 AS has_multiple_custom_scheme,
  COUNT(DISTINCT helper_id) > 1 AS has_multiple_helpers
FROM membership_bridge GROUP BY shift_id
