SELECT pickup_date, count(*) AS total_trips,
       round(sum(pay) * 100 / count(*))::BIGINT * 0.01 AS avg_driver_pay,
       round(sum(fare - pay) * 100 / count(*))::BIGINT * 0.01 AS avg_platform_cut,
       round((sum(fare - pay) * 1000000)::HUGEINT / nullif((sum(fare) * 100)::HUGEINT, 0))::BIGINT * 0.01 AS take_rate_pct
FROM priced_rides WHERE pickup_date IS NOT NULL AND fare IS NOT NULL AND pay IS NOT NULL GROUP BY ALL
