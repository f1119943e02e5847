-- requires: _allocation_status
SELECT visit_id, helper_id, shift_id, in_feed, helper_hours, allocation_ok, allocation_reason
FROM _allocation_status
