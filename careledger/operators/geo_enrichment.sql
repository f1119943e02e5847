-- requires: _visits_clean, _latest_profiles
SELECT v.visit_id, v.membership_key AS membership_id, p.latitude, p.longitude
FROM _visits_clean v LEFT JOIN _latest_profiles p ON p.membership_key = v.membership_key
