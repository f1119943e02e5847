-- requires: _cost_lines, rule_map_load
SELECT l.*, m.gl_account, m.gl_code
FROM _cost_lines l LEFT JOIN rule_map_load m
  ON m.rule_key = regexp_replace(l.rule_name, '^\s+|\s+$', '', 'g')
