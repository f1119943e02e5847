-- requires: _priced
SELECT s.scheme,
  COUNT(p.visit_id) FILTER (WHERE p.claim_eligible) AS eligible,
  COUNT(p.visit_id) FILTER (WHERE p.claim_eligible AND p.claim_matched) AS matched,
  COUNT(p.visit_id) FILTER (WHERE p.claim_eligible AND NOT p.claim_matched) AS unmatched
FROM (VALUES ('dva'), ('vhc'), ('chsp')) s(scheme)
LEFT JOIN _priced p ON p.scheme = s.scheme
GROUP BY s.scheme
