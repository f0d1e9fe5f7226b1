SELECT pickup_year, pickup_month, count(*) FILTER (scope = 'initial') AS trips_before,
       count(*) FILTER (scope = 'both') - count(*) FILTER (scope = 'initial') AS trips_added,
       count(*) FILTER (scope = 'both') AS trips_after
FROM all_trips GROUP BY ALL
