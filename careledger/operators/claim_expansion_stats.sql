-- requires: _claims_expanded
SELECT source_file, COUNT(*) AS lines_in, SUM(rows_out)::BIGINT AS rows_out, SUM(unresolved)::BIGINT AS unresolved
FROM (SELECT claim_line_id, source_file, COUNT(*) AS rows_out,
        COUNT(*) FILTER (WHERE visit_id IS NULL) AS unresolved
      FROM _claims_expanded GROUP BY claim_line_id, source_file)
GROUP BY ROLLUP (source_file)
