WITH loads AS (
    SELECT CASE scope WHEN 'initial' THEN 1 ELSE 2 END AS load_no, * FROM all_facts WHERE scope <> 'delivered'
), top_routes AS (
    SELECT load_no, count(*) AS trips FROM loads WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY load_no, pu_location_id, do_location_id HAVING count(*) > 100
    QUALIFY row_number() OVER (PARTITION BY load_no ORDER BY sum(total_amount) DESC NULLS LAST, pu_location_id, do_location_id) <= 50
)
SELECT n AS load_no,
       unnest(['vw_daily_revenue', 'vw_peak_hour_analysis', 'vw_payment_distribution',
               'vw_trip_duration_analysis', 'vw_weekly_revenue']) AS view_name,
       (SELECT count(*) FROM loads WHERE load_no = n) AS trips_covered
FROM (VALUES (1), (2)) numbers(n)
UNION ALL
SELECT n, 'vw_top_routes', (SELECT coalesce(sum(trips), 0)::BIGINT FROM top_routes WHERE load_no = n)
FROM (VALUES (1), (2)) numbers(n)
