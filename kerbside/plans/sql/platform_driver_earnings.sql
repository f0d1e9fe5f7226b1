SELECT platform, pickup_date - (isodow(pickup_date) - 1)::INT AS week_start, count(*) AS total_trips,
       sum(pay) AS total_pay, coalesce(sum(tip), 0) AS total_tips,
       3600 * sum(pay + coalesce(tip, 0))::DOUBLE / sum(trip_seconds) AS earnings_per_hour,
       100 * sum(fare - pay)::DOUBLE / sum(fare) AS take_rate_pct, count(*) FILTER (pay > fare) AS subsidized_trips
FROM priced_rides WHERE pickup_date IS NOT NULL AND pay IS NOT NULL AND fare > 0 AND trip_seconds > 0 GROUP BY ALL
