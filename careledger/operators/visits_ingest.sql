-- requires: _visits_clean
SELECT visit_id, shift_id, helper_id, membership_uuid, membership_community_name, scheme,
       visit_rate, price, actual_hours, projected_hours, exported_at
FROM _visits_clean
WHERE shift_id IS NOT NULL
