WITH windowed AS (
    SELECT district, date_trunc('hour', pickup_datetime)
                     + to_minutes(15 * (minute(pickup_datetime) // 15 - unnest([0, 1, 2, 3]))) AS window_start
    FROM district_rides WHERE pickup_datetime IS NOT NULL
)
SELECT *, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS total_trips FROM windowed GROUP BY ALL
