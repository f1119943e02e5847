-- requires: _priced
SELECT visit_id, scheme, shift_id, membership_uuid, original_price
FROM _priced WHERE claim_eligible AND NOT claim_matched
