-- requires: _visits_clean, invoice_line_accounts
SELECT visit_id, membership_uuid, scheme, shift_id, price
FROM _visits_clean
WHERE shift_id IS NOT NULL AND scheme IN ('sah', 'hcp')
  AND (membership_uuid IS NULL OR membership_uuid NOT IN
       (SELECT membership_uuid FROM invoice_line_accounts WHERE membership_uuid IS NOT NULL))
