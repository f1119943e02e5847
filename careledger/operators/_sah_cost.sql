-- requires: _pkg_visits, _sah_feed
SELECT v.membership_uuid, v.shift_id AS visit_shift_id, v.visit_id, v.membership_funding_scheme,
  CAST(round_even(CAST(CASE WHEN v.helper_id IS NOT NULL AND f.shift_id IS NOT NULL AND COALESCE(h.hh, 0) > 0
       THEN COALESCE(c.hc, 0) * COALESCE(v.actual_hours, 0.0) / h.hh * 1.2075 ELSE 0.0 END
       AS DECIMAL(38,10)), 2) AS DOUBLE) AS sah_cost_allocated
FROM (SELECT * FROM _pkg_visits WHERE price <> 0) v
LEFT JOIN (SELECT shift_id FROM _sah_feed) f ON f.shift_id = v.shift_id
LEFT JOIN (SELECT helper_id, CAST(SUM(CAST(total_cost AS DECIMAL(38,10))) AS DOUBLE) AS hc
           FROM _sah_feed WHERE helper_id IS NOT NULL GROUP BY helper_id) c ON c.helper_id = v.helper_id
LEFT JOIN (SELECT helper_id, CAST(SUM(CAST(COALESCE(actual_hours, 0.0) AS DECIMAL(38,10))) AS DOUBLE) AS hh
           FROM _pkg_visits WHERE price <> 0 AND helper_id IS NOT NULL GROUP BY helper_id) h
  ON h.helper_id = v.helper_id
