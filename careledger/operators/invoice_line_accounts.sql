SELECT invoice_line_id,
  NULLIF(regexp_replace(membership_uuid, '^\s+|\s+$', '', 'g'), '') AS membership_uuid,
  CASE
    WHEN lower(regexp_replace(line_sah_service_type, '^\s+|\s+$', '', 'g')) = 'care management'
      THEN '40103 - HCP Revenue - Care Management'
    WHEN p IS NULL OR p = ''
      OR COALESCE(regexp_matches(p, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AND TRY_CAST(p AS DOUBLE) = 0, false)
      THEN '40105 - HCP Revenue - Other'
    ELSE '40101 - HCP Revenue - Services' END AS revenue_account,
  CASE WHEN COALESCE(lower(regexp_replace(invoice_category, '^\s+|\s+$', '', 'g')), 'invoice') = 'credit_note'
       THEN -abs(line_net_amount) ELSE abs(line_net_amount) END AS signed_amount
FROM (SELECT *, regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS p FROM invoice_lines)
