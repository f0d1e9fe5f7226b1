WITH with_times AS (FROM ride_hail_trips WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL),
with_distance AS (FROM with_times WHERE trip_miles > 0),
with_fare AS (FROM with_distance WHERE passenger_fare > 0),
without_repeats AS (SELECT DISTINCT * FROM with_fare),
stages AS (
    SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS rows_left FROM ride_hail_trips
    UNION ALL SELECT 2, 'timestamps', count(*) FROM with_times
    UNION ALL SELECT 3, 'distance', count(*) FROM with_distance
    UNION ALL SELECT 4, 'fare', count(*) FROM with_fare
    UNION ALL SELECT 5, 'repeats', count(*) FROM without_repeats
    UNION ALL SELECT 6, 'duration', count(*) FROM without_repeats WHERE trip_seconds BETWEEN 1 AND 17999
)
SELECT *, lag(rows_left, 1, rows_left) OVER (ORDER BY stage_no) - rows_left AS rows_removed FROM stages
