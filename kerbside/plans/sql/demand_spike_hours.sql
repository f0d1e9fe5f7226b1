WITH hours AS (
    SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS total_trips
    FROM ride_hail_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT h.hour_start, h.total_trips, avg(e.total_trips) AS baseline_trips,
       coalesce(h.total_trips > 2 * avg(e.total_trips), false) AS is_spike
FROM hours h LEFT JOIN hours e ON date_diff('hour', e.hour_start, h.hour_start) IN (168, 336, 504, 672)
GROUP BY 1, 2
