WITH solo AS (
    SELECT pickup_datetime,
           count(*) OVER (PARTITION BY pulocationid, dolocationid ORDER BY epoch_us(pickup_datetime)
                          RANGE BETWEEN 300000000 PRECEDING AND 300000000 FOLLOWING) AS nearby
    FROM (SELECT DISTINCT * FROM ride_hail_trips)
    WHERE shared_flag IS DISTINCT FROM 'Y' AND pickup_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
)
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS solo_trips, count(*) FILTER (nearby > 1) AS poolable_trips
FROM solo GROUP BY ALL
