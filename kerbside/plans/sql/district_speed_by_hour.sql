WITH speeds AS (
    SELECT coalesce(district, 'Unknown') AS district, pickup_hour, count(*) AS n,
           list(trip_distance * 3600 / seconds ORDER BY trip_distance * 3600 / seconds) AS sorted
    FROM trips LEFT JOIN city_zones ON pulocationid = location_id
    WHERE isfinite(trip_distance * 3600 / seconds) GROUP BY ALL
)
SELECT district, pickup_hour, n AS total_trips, sorted[(n + 9) // 10] AS p10_mph,
       sorted[(n + 1) // 2] AS median_mph, sorted[(9 * n + 9) // 10] AS p90_mph
FROM speeds
