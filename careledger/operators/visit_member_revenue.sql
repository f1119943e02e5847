-- requires: _priced, member_revenue
SELECT p.visit_id, p.membership_uuid,
  CAST(round_even(CAST(r.sah_revenue AS DECIMAL(38,10)), 2) AS DOUBLE) AS sah_revenue,
  CAST(COALESCE(mh.h, 0) AS DOUBLE) AS member_hours,
  CAST(round_even(CAST(CASE WHEN r.sah_revenue IS NULL THEN NULL
                            WHEN COALESCE(mh.h, 0) > 0
                              THEN r.sah_revenue * COALESCE(p.actual_hours, 0.0) / CAST(mh.h AS DOUBLE)
                            ELSE 0.0 END AS DECIMAL(38,10)), 2) AS DOUBLE) AS sah_visit_revenue
FROM _priced p
LEFT JOIN member_revenue r ON r.membership_uuid = p.membership_uuid
LEFT JOIN (SELECT membership_uuid, SUM(CAST(COALESCE(actual_hours, 0.0) AS DECIMAL(38,10))) AS h
           FROM _priced WHERE membership_uuid IS NOT NULL GROUP BY membership_uuid) mh
  ON mh.membership_uuid = p.membership_uuid
