-- requires: _visits_clean, _latest_profiles
SELECT v.visit_id,
  CASE WHEN v.rk <= 100 THEN p.latitude END AS latitude,
  CASE WHEN v.rk <= 100 THEN p.longitude END AS longitude,
  v.rk <= 100 AS enriched
FROM (SELECT *, row_number() OVER (ORDER BY visit_id) AS rk FROM _visits_clean) v
LEFT JOIN _latest_profiles p ON p.membership_key = v.membership_key
