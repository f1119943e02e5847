-- requires: _visits_clean, _latest_profiles
SELECT COUNT(*) AS rows, COUNT(v.membership_key) AS rows_with_id,
  COUNT(DISTINCT v.membership_key) AS distinct_ids,
  COUNT(DISTINCT p.membership_key) AS ids_matched,
  COUNT(DISTINCT v.membership_key) - COUNT(DISTINCT p.membership_key) AS ids_failed,
  COUNT(DISTINCT CASE WHEN p.latitude IS NOT NULL THEN p.membership_key END) AS ids_with_coordinates
FROM _visits_clean v LEFT JOIN _latest_profiles p ON p.membership_key = v.membership_key
