-- requires: claims_export
SELECT * FROM claims_export
WHERE visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM visits WHERE visit_id IS NOT NULL)
