WITH ends AS (
    SELECT pulocationid AS location_id, hour(pickup_datetime)::INT AS hour_of_day, -1 AS flow FROM ride_hail_trips
    UNION ALL SELECT dolocationid, hour(dropoff_datetime), 1 FROM ride_hail_trips
)
SELECT location_id, hour_of_day, count(*) FILTER (flow < 0) AS pickups, count(*) FILTER (flow > 0) AS dropoffs,
       sum(flow)::BIGINT AS net_inflow,
       sum(sum(flow)) OVER (PARTITION BY location_id ORDER BY hour_of_day)::BIGINT AS running_net_inflow
FROM ends WHERE location_id IS NOT NULL AND hour_of_day IS NOT NULL GROUP BY 1, 2
