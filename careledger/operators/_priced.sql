-- requires: _class_keyed_visits, _claims_per_visit
SELECT v.*,
  v.price AS original_price,
  CASE
    WHEN v.scheme = 'dva' THEN COALESCE(CAST(c.dva_amount AS DOUBLE), 0.0)
    WHEN v.scheme = 'vhc' AND v.price = 0 THEN COALESCE(c.vhc_rate * COALESCE(v.actual_hours, 0.0) + c.vhc_copay, 0.0)
    WHEN v.scheme = 'chsp' THEN COALESCE(CAST(c.chsp_revenue AS DOUBLE), 0.0)
    ELSE v.price END AS priced_price,
  (v.scheme IN ('dva', 'chsp') OR (v.scheme = 'vhc' AND v.price = 0)) AS claim_eligible,
  CASE v.scheme WHEN 'dva' THEN COALESCE(c.dva_rows, 0) > 0
                WHEN 'vhc' THEN v.price = 0 AND COALESCE(c.vhc_rows, 0) > 0
                WHEN 'chsp' THEN COALESCE(c.chsp_rows, 0) > 0 ELSE false END AS claim_matched
FROM _class_keyed_visits v LEFT JOIN _claims_per_visit c ON c.visit_id = v.visit_id
