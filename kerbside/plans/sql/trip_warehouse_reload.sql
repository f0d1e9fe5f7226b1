SELECT * EXCLUDE (seconds, pulocationid, dolocationid, raw_vendor_id) FROM facts
