-- requires: visit_revenue, _wb_lines
SELECT 'visits' AS subject, COUNT(*) AS rows, COUNT(*) FILTER (WHERE class_name IS NULL) AS unmapped FROM visit_revenue
UNION ALL
SELECT 'cost_lines', COUNT(*), COUNT(*) FILTER (WHERE gl_account IS NULL) FROM _wb_lines
