-- requires: _claims_expanded
SELECT claim_line_id, position, visit_id, CAST(amount_raw AS DECIMAL(18,2)) AS amount, source_file
FROM _claims_expanded
