SELECT TRY_CAST(vendorid AS INT) AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN passenger_count = floor(passenger_count) THEN TRY_CAST(passenger_count AS INT) END AS passenger_count,
       TRY_CAST(trip_distance::VARCHAR AS DECIMAL(10,2)) AS trip_distance,
       TRY_CAST(pulocationid AS INT) AS pu_location_id, TRY_CAST(dolocationid AS INT) AS do_location_id,
       CASE WHEN ratecodeid = floor(ratecodeid) THEN TRY_CAST(ratecodeid AS INT) END AS rate_code_id,
       CASE WHEN length(store_and_fwd_flag) <= 3 THEN store_and_fwd_flag END AS store_and_fwd_flag,
       TRY_CAST(COLUMNS('amount|extra|tax|surcharge')::VARCHAR AS DECIMAL(10,2)),
       NULL::DECIMAL(10,2) AS congestion_surcharge, NULL::DECIMAL(10,2) AS airport_fee,
       CASE WHEN regexp_full_match(payment_type, ' *[+-]?[0-9]+ *') THEN TRY_CAST(payment_type AS INT) END AS payment_type
FROM metered_archive
