-- requires: invoice_line_accounts
SELECT membership_uuid,
  CAST(COALESCE(SUM(CAST(signed_amount AS DECIMAL(38,10))), 0) AS DOUBLE) AS sah_revenue
FROM invoice_line_accounts
WHERE membership_uuid IS NOT NULL
  AND revenue_account IN ('40101 - HCP Revenue - Services', '40103 - HCP Revenue - Care Management')
GROUP BY membership_uuid
