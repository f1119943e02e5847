-- requires: member_revenue, _sah_cost
SELECT COALESCE(r.membership_uuid, c.membership_uuid) AS membership_uuid,
  CAST(round_even(CAST(COALESCE(r.sah_revenue, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS revenue,
  CAST(round_even(COALESCE(c.cost, 0), 2) AS DOUBLE) AS cost,
  COALESCE(c.visits, 0) AS visits,
  CAST(round_even(round_even(CAST(COALESCE(r.sah_revenue, 0) AS DECIMAL(38,10)), 2) - COALESCE(c.cost, 0), 2) AS DOUBLE) AS margin
FROM member_revenue r
FULL OUTER JOIN (SELECT membership_uuid, SUM(CAST(sah_cost_allocated AS DECIMAL(38,10))) AS cost, COUNT(*) AS visits
                 FROM _sah_cost GROUP BY membership_uuid) c ON c.membership_uuid = r.membership_uuid
