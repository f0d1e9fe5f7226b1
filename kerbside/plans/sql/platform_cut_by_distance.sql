SELECT platform,
       CASE WHEN trip_miles < 1 THEN 0 WHEN trip_miles < 2 THEN 1 WHEN trip_miles < 5 THEN 2
            WHEN trip_miles < 10 THEN 5 WHEN trip_miles < 20 THEN 10 ELSE 20 END AS from_miles,
       count(*) AS total_trips, round(sum(fare) * 100 / count(*))::BIGINT * 0.01 AS avg_fare,
       round(sum(fare - pay) * 100 / count(*))::BIGINT * 0.01 AS avg_platform_cut,
       round((sum(fare - pay) * 1000000)::HUGEINT / (sum(fare) * 100)::HUGEINT)::BIGINT * 0.01 AS take_rate_pct
FROM priced_rides WHERE fare > 0 AND pay IS NOT NULL AND trip_miles > 0 AND isfinite(trip_miles) GROUP BY ALL
