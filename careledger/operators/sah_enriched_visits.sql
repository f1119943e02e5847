-- requires: _pkg_visits, _sah_feed, member_revenue
SELECT v.visit_id, v.membership_uuid, v.shift_id,
  CAST(round_even(CAST(CASE WHEN v.helper_id IS NOT NULL AND f.shift_id IS NOT NULL AND COALESCE(h.hh, 0) > 0
       THEN COALESCE(c.hc, 0) * COALESCE(v.actual_hours, 0.0) / h.hh * 1.2075 ELSE 0.0 END
       AS DECIMAL(38,10)), 2) AS DOUBLE) AS visit_cost_allocated,
  CAST(round_even(CAST(COALESCE(r.sah_revenue, 0.0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS sah_revenue,
  CAST(round_even(CAST(CASE WHEN COALESCE(m.mh, 0) > 0
       THEN COALESCE(r.sah_revenue, 0.0) * COALESCE(v.actual_hours, 0.0) / m.mh ELSE 0.0 END
       AS DECIMAL(38,10)), 2) AS DOUBLE) AS sah_visit_revenue
FROM (SELECT * FROM _pkg_visits WHERE price <> 0 AND membership_community_name = 'Central Coast') v
LEFT JOIN (SELECT shift_id FROM _sah_feed) f ON f.shift_id = v.shift_id
LEFT JOIN (SELECT helper_id, CAST(SUM(CAST(total_cost AS DECIMAL(38,10))) AS DOUBLE) AS hc
           FROM _sah_feed WHERE helper_id IS NOT NULL GROUP BY helper_id) c ON c.helper_id = v.helper_id
LEFT JOIN (SELECT helper_id, CAST(SUM(CAST(COALESCE(actual_hours, 0.0) AS DECIMAL(38,10))) AS DOUBLE) AS hh
           FROM _pkg_visits WHERE price <> 0 AND membership_community_name = 'Central Coast'
             AND helper_id IS NOT NULL GROUP BY helper_id) h ON h.helper_id = v.helper_id
LEFT JOIN member_revenue r ON r.membership_uuid = v.membership_uuid
LEFT JOIN (SELECT membership_uuid, SUM(COALESCE(actual_hours, 0.0)) AS mh
           FROM _pkg_visits WHERE price <> 0 AND membership_community_name = 'Central Coast'
             AND membership_uuid IS NOT NULL GROUP BY membership_uuid) m ON m.membership_uuid = v.membership_uuid
