SELECT visit_id,
  lower(regexp_replace(arg_min_null(service_type, claim_id), '^\s+|\s+$', '', 'g')) AS first_service_type,
  CASE lower(regexp_replace(arg_min_null(service_type, claim_id), '^\s+|\s+$', '', 'g'))
    WHEN 'da' THEN 98.72 WHEN 'pc' THEN 115.05 WHEN 'ri' THEN 73.00 ELSE 0.0 END AS rate,
  COALESCE(SUM(copayment_amount), 0.0) AS copayment,
  COUNT(*) AS claims
FROM vhc_claims WHERE visit_id IS NOT NULL GROUP BY visit_id
