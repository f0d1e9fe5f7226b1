SELECT pickup_date, count(*) FILTER (scope = 'both') AS lake_trips, count(*) FILTER (scope = 'initial') AS table_trips,
       coalesce(sum(total_amount) FILTER (scope = 'both'), 0) AS lake_revenue,
       coalesce(sum(total_amount) FILTER (scope = 'initial'), 0) AS table_revenue,
       lake_trips = table_trips AND lake_revenue = table_revenue AS in_sync
FROM all_facts GROUP BY pickup_date
