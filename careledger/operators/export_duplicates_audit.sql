SELECT 'visits' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT visit_id) AS distinct_keys,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM visits)) AS repeated_rows, 0::BIGINT AS superseded
FROM visits
UNION ALL
SELECT 'shift_costs', COUNT(*), COUNT(DISTINCT shift_cost_line_id),
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shift_costs)),
  (SELECT COUNT(*) FROM (SELECT DISTINCT shift_cost_line_id, shift_updated_at FROM shift_costs))
    - COUNT(DISTINCT shift_cost_line_id)
FROM shift_costs
