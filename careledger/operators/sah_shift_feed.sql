-- requires: _sah_feed
SELECT * FROM _sah_feed
