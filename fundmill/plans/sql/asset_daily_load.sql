-- Without the surrogate key, whose value is open.
SELECT * EXCLUDE (_bronze_record_id) FROM conform_asset
