-- requires: _priced, _feed, _feed_helper_hours
SELECT p.visit_id, p.helper_id, p.shift_id, p.actual_hours, p.membership_uuid,
  f.shift_id IS NOT NULL AS in_feed,
  CAST(COALESCE(h.hh, 0) AS DOUBLE) AS helper_hours,
  p.helper_id IS NOT NULL AND f.shift_id IS NOT NULL AND COALESCE(h.hh, 0) > 0 AS allocation_ok,
  CASE WHEN p.helper_id IS NOT NULL AND COALESCE(h.hh, 0) <= 0 THEN 'zero_helper_hours'
       WHEN p.shift_id IS NOT NULL AND f.shift_id IS NULL THEN 'no_shift_match'
       WHEN p.helper_id IS NULL THEN 'missing_helper_id'
       WHEN p.shift_id IS NULL THEN 'missing_shift_id'
       ELSE 'ok' END AS allocation_reason
FROM _priced p
LEFT JOIN (SELECT shift_id FROM _feed) f ON f.shift_id = p.shift_id
LEFT JOIN _feed_helper_hours h ON h.helper_id = p.helper_id
