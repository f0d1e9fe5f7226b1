SELECT coalesce(district, 'Unknown') AS district, pickup_hour, count(*) AS card_trips,
       count(*) FILTER (tip_amount > 0) AS tipped_trips,
       100 * sum(tip_amount)::DOUBLE / nullif(sum(fare_amount), 0) AS tip_pct
FROM facts LEFT JOIN city_zones ON pulocationid = location_id
WHERE payment_type = 1 AND fare_amount IS NOT NULL AND tip_amount IS NOT NULL
GROUP BY ALL
