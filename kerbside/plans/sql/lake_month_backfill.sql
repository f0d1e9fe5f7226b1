SELECT pickup_year, pickup_month, count(*) AS total_trips, sum(total_amount) AS total_revenue, scope = 'both' AS rebuilt
FROM all_facts
WHERE scope = CASE WHEN pickup_year = 2024 AND pickup_month = 12 THEN 'both' ELSE 'initial' END GROUP BY ALL
