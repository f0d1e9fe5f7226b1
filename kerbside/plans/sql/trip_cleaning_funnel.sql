WITH raw_rows AS (FROM enriched WHERE scope = 'initial'),
with_times AS (FROM raw_rows WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL),
with_distance AS (FROM with_times WHERE trip_distance > 0),
with_fare AS (FROM with_distance WHERE fare_amount > 0),
with_passengers AS (FROM with_fare WHERE passenger_count BETWEEN 1 AND 6),
stages AS (
    SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS rows_left FROM raw_rows
    UNION ALL SELECT 2, 'timestamps', count(*) FROM with_times
    UNION ALL SELECT 3, 'distance', count(*) FROM with_distance
    UNION ALL SELECT 4, 'fare', count(*) FROM with_fare
    UNION ALL SELECT 5, 'passengers', count(*) FROM with_passengers
    UNION ALL SELECT 6, 'repeats', count(*) FROM (SELECT DISTINCT * FROM with_passengers)
    UNION ALL SELECT 7, 'duration', count(*) FROM trips
)
SELECT *, lag(rows_left, 1, rows_left) OVER (ORDER BY stage_no) - rows_left AS rows_removed FROM stages
