-- requires: _visits_clean, invoice_line_accounts
SELECT * FROM _visits_clean
WHERE shift_id IS NOT NULL AND scheme IN ('sah', 'hcp')
  AND membership_uuid IN (SELECT membership_uuid FROM invoice_line_accounts WHERE membership_uuid IS NOT NULL)
