-- requires: class_hour_shares
SELECT shift_id, COUNT(DISTINCT class_group) AS groups,
  CASE WHEN COUNT(DISTINCT class_group) = 1 THEN 'Phase 1' ELSE 'Phase 2' END AS phase,
  bool_or(class_group = '12') AS has_group_12
FROM class_hour_shares GROUP BY shift_id
