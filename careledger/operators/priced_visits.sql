-- requires: _priced
SELECT visit_id, shift_id, helper_id, membership_uuid, scheme, class_name, original_price,
       priced_price AS price, actual_hours
FROM _priced
