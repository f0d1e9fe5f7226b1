WITH metered AS (
    SELECT pulocationid, dolocationid, count(*) AS n, round(sum(fare_amount) * 100 / count(*))::BIGINT * 0.01 AS mean
    FROM facts WHERE fare_amount > 0 GROUP BY ALL
), hailed AS (
    SELECT pulocationid, dolocationid, count(*) AS n, round(sum(fare) * 100 / count(*))::BIGINT * 0.01 AS mean
    FROM (SELECT DISTINCT * FROM priced_rides) WHERE fare > 0 GROUP BY ALL
)
SELECT pulocationid AS pickup_zone, dolocationid AS dropoff_zone, metered.n AS metered_count,
       hailed.n AS ride_hail_count, metered.mean AS metered_avg_fare, hailed.mean AS ride_hail_avg_fare,
       hailed.mean - metered.mean AS fare_gap
FROM metered JOIN hailed USING (pulocationid, dolocationid)
