WITH peak AS (
    SELECT hour(pickup_datetime)::INT AS hour, count(*) AS rides FROM ride_hail_trips
    WHERE pickup_datetime IS NOT NULL GROUP BY ALL ORDER BY rides DESC, hour LIMIT 1
)
SELECT count(*) AS total_trips, (SELECT hour FROM peak) AS peak_hour, (SELECT rides FROM peak) AS peak_hour_trips,
       round(10000 * count(*) FILTER (shared_flag IS DISTINCT FROM 'Y') / nullif(count(*), 0))::BIGINT * 0.01 AS solo_pct,
       round(10000 * count(*) FILTER (shared_flag = 'Y') / nullif(count(*), 0))::BIGINT * 0.01 AS shared_pct,
       round(sum(fare - pay) * 100 / count(fare - pay))::BIGINT * 0.01 AS avg_platform_cut
FROM priced_rides
