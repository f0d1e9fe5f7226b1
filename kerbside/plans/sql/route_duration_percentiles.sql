WITH routes AS (
    SELECT pulocationid AS pickup_zone, dolocationid AS dropoff_zone, count(*) AS n, list(seconds ORDER BY seconds) AS sorted
    FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL
)
SELECT pickup_zone, dropoff_zone, n AS total_trips, sorted[(50 * n + 99) // 100] AS p50_seconds,
       sorted[(90 * n + 99) // 100] AS p90_seconds, sorted[(99 * n + 99) // 100] AS p99_seconds
FROM routes
