SELECT pickup_date, sum(earlier)::BIGINT AS trips_before, sum(later)::BIGINT AS trips_after,
       count(*) FILTER (later > earlier) AS trips_added, count(*) FILTER (later < earlier) AS trips_removed,
       coalesce(sum(TRY_CAST(total_amount::VARCHAR AS DECIMAL(10,2)) * (later - earlier)), 0) AS revenue_change
FROM (
    SELECT * EXCLUDE (scope), count(*) FILTER (scope = 'initial') AS earlier, count(*) FILTER (scope = 'both') AS later
    FROM all_trips WHERE scope != 'delivered' GROUP BY ALL
) GROUP BY pickup_date
