SELECT column_name, row_number() OVER ()::INT AS ordinal_position,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
       CASE column_name WHEN 'store_and_fwd_flag' THEN 3 WHEN 'payment_type_desc' THEN 20 END AS character_maximum_length
FROM (DESCRIBE SELECT * EXCLUDE (seconds, pulocationid, dolocationid, raw_vendor_id) FROM facts)
