-- requires: claims_export
SELECT * FROM claims_export
