-- requires: invoice_line_accounts, _visits_clean
SELECT t.membership_uuid, n.membership_name, t.total_cost, t.total_cost / 1.05 AS purchases
FROM (SELECT membership_uuid,
        CAST(COALESCE(SUM(CAST(signed_amount AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_cost
      FROM invoice_line_accounts
      WHERE membership_uuid IS NOT NULL AND revenue_account = '40105 - HCP Revenue - Other'
      GROUP BY membership_uuid) t
LEFT JOIN (SELECT membership_uuid,
             arg_min(nm, visit_id) FILTER (WHERE nm IS NOT NULL) AS membership_name
           FROM (SELECT membership_uuid, visit_id,
                   NULLIF(regexp_replace(membership_name, '^\s+|\s+$', '', 'g'), '') AS nm
                 FROM _visits_clean WHERE membership_uuid IS NOT NULL)
           GROUP BY membership_uuid) n ON n.membership_uuid = t.membership_uuid
