WITH rides AS (
    SELECT DISTINCT * FROM ride_hail_trips WHERE dropoff_datetime > pickup_datetime
), changes AS (
    SELECT pickup_datetime AS moment, 1 AS change FROM rides UNION ALL SELECT dropoff_datetime, -1 FROM rides
), levels AS (
    SELECT *, sum(change) OVER (ORDER BY moment)::BIGINT AS under_way FROM changes
)
SELECT moment::DATE AS pickup_date, max(under_way) AS peak_rides, first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels WHERE change = 1 GROUP BY ALL
