-- The forms of the data that the other statements start from.
--
-- Doubles become decimals by way of their text, which rounds 1.005 up. Means are rounded in whole
-- cents, as round(sum(x) * 100 / count(x))::BIGINT * 0.01, where a tie is an exact double.
WITH delivered AS (
    SELECT * EXCLUDE (record_id, file_name, landed_at) FROM metered_deliveries
), scoped AS (
    SELECT 'initial' AS scope, * FROM metered_trips
    UNION ALL SELECT 'delivered', * FROM delivered
    UNION ALL SELECT 'both', * FROM metered_trips
    UNION ALL SELECT 'both', * FROM delivered
), timed AS (
    SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime),
                        date_trunc('second', tpep_dropoff_datetime)) AS seconds,
           CASE WHEN trip_distance > 0 THEN total_amount / trip_distance ELSE 0 END AS per_mile
    FROM scoped
), enriched AS (
    SELECT *,
           seconds / 60 AS trip_duration_minutes,
           hour(tpep_pickup_datetime)::INT AS pickup_hour,
           (dayofweek(tpep_pickup_datetime) + 1)::INT AS pickup_day,
           tpep_pickup_datetime::DATE AS pickup_date,
           month(tpep_pickup_datetime)::INT AS pickup_month,
           year(tpep_pickup_datetime)::INT AS pickup_year,
           coalesce(TRY_CAST(per_mile::VARCHAR AS DECIMAL(38,2))::VARCHAR::DOUBLE, per_mile) AS revenue_per_mile,
           coalesce(MAP {1: 'Credit Card', 2: 'Cash', 3: 'No Charge', 4: 'Dispute'}[TRY_CAST(payment_type AS INT)],
                    'Unknown') AS payment_type_desc
    FROM timed
), all_trips AS (
    SELECT DISTINCT * FROM enriched
    WHERE trip_distance > 0 AND fare_amount > 0
      AND passenger_count BETWEEN 1 AND 6 AND seconds BETWEEN 1 AND 17999
), all_facts AS (
    SELECT scope, seconds, pulocationid, dolocationid,
           TRY_CAST(vendor_id AS INT) AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
           pickup_date, pickup_hour, pickup_day, pickup_month, pickup_year,
           passenger_count::INT AS passenger_count,
           TRY_CAST(trip_distance::VARCHAR AS DECIMAL(10,2)) AS trip_distance,
           TRY_CAST(pulocationid AS INT) AS pu_location_id,
           TRY_CAST(dolocationid AS INT) AS do_location_id,
           TRY_CAST(rate_code_id AS INT) AS rate_code_id,
           CASE WHEN length(store_and_fwd_flag) <= 3 THEN store_and_fwd_flag END AS store_and_fwd_flag,
           TRY_CAST(COLUMNS('amount|extra|tax|surcharge|fee')::VARCHAR AS DECIMAL(10,2)),
           TRY_CAST(payment_type AS INT) AS payment_type, payment_type_desc,
           TRY_CAST(COLUMNS('minutes|revenue')::VARCHAR AS DECIMAL(10,2)),
           vendor_id AS raw_vendor_id
    FROM all_trips
), trips AS (
    SELECT * EXCLUDE (scope) FROM all_trips WHERE scope = 'initial'
), facts AS (
    SELECT * EXCLUDE (scope) FROM all_facts WHERE scope = 'initial'
), priced_rides AS (
    SELECT *, pickup_datetime::DATE AS pickup_date,
           TRY_CAST(passenger_fare::VARCHAR AS DECIMAL(10,2)) AS fare,
           TRY_CAST(driver_pay::VARCHAR AS DECIMAL(10,2)) AS pay,
           TRY_CAST(tips::VARCHAR AS DECIMAL(10,2)) AS tip,
           TRY_CAST(trip_miles::VARCHAR AS DECIMAL(10,2)) AS miles
    FROM ride_hail_trips
), district_rides AS (
    SELECT r.*, coalesce(z.district, 'Unknown') AS district
    FROM ride_hail_trips r LEFT JOIN city_zones z ON r.pulocationid = z.location_id
)
