-- requires: _sah_cost
SELECT * FROM _sah_cost
