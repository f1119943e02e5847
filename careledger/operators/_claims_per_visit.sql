-- requires: _claims_expanded
SELECT visit_id,
  SUM(CASE WHEN kind = 'dva' THEN dva_amount END) AS dva_amount,
  COUNT(*) FILTER (WHERE kind = 'dva') AS dva_rows,
  arg_min(vhc_rate, claim_order) FILTER (WHERE kind = 'vhc') AS vhc_rate,
  SUM(CASE WHEN kind = 'vhc' THEN vhc_copay END) AS vhc_copay,
  COUNT(*) FILTER (WHERE kind = 'vhc') AS vhc_rows,
  SUM(CASE WHEN kind = 'chsp' THEN chsp_revenue END) AS chsp_revenue,
  COUNT(*) FILTER (WHERE kind = 'chsp') AS chsp_rows
FROM (
  SELECT visit_id, 'dva' AS kind, CAST(amount_raw AS DECIMAL(38,10)) AS dva_amount, NULL::BIGINT AS claim_order,
         NULL::DOUBLE AS vhc_rate, NULL::DOUBLE AS vhc_copay, NULL::DECIMAL(38,10) AS chsp_revenue
  FROM _claims_expanded WHERE visit_id IS NOT NULL
  UNION ALL
  SELECT visit_id, 'vhc', NULL, claim_id,
    CASE lower(regexp_replace(service_type, '^\s+|\s+$', '', 'g'))
      WHEN 'da' THEN 98.72 WHEN 'pc' THEN 115.05 WHEN 'ri' THEN 73.00 ELSE 0.0 END,
    COALESCE(copayment_amount, 0.0), NULL
  FROM vhc_claims WHERE visit_id IS NOT NULL
  UNION ALL
  SELECT vid, 'chsp', NULL, NULL, NULL, NULL,
    CAST(rate * COALESCE(time_minutes, 0.0) / 60.0 + COALESCE(client_contribution, 0.0) AS DECIMAL(38,10))
  FROM (
    SELECT time_minutes, client_contribution,
      TRY_CAST(CASE
        WHEN sid IS NULL OR sid IN ('', 'nan', 'None', '<NA>') THEN NULL
        WHEN regexp_matches(sid, '^[+-]?\d+(\.0*)?$')
          THEN CAST(CAST(regexp_replace(sid, '\.0*$', '') AS DECIMAL(38,0)) AS VARCHAR)
        ELSE sid END AS BIGINT) AS vid,
      CASE
        WHEN contains(COALESCE(outlet_id, ''), 'Community Home Support')
          THEN CASE WHEN contains(COALESCE(service_type_id, ''), 'Domestic Assistance') THEN 65.24 ELSE 0.0 END
        WHEN contains(COALESCE(outlet_id, ''), 'Allied Health and Therapy Services') THEN 136.52
        WHEN contains(COALESCE(outlet_id, ''), 'Domestic Assistance') THEN 65.24
        WHEN contains(COALESCE(outlet_id, ''), 'Home or Community General Respite') THEN 61.84
        WHEN contains(COALESCE(outlet_id, ''), 'Individual Social Support') THEN 55.74
        WHEN contains(COALESCE(outlet_id, ''), 'Personal Care') THEN 64.69
        ELSE 0.0 END AS rate
    FROM (SELECT *, regexp_replace(regexp_replace(regexp_replace(session_id, '^\s+|\s+$', '', 'g'),
                                                  '_visit_fee$', ''), '^\s+|\s+$', '', 'g') AS sid
          FROM chsp_sessions))
  WHERE vid IS NOT NULL)
GROUP BY visit_id
