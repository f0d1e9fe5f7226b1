WITH routes AS (
    SELECT make_date(pickup_year, pickup_month, 1) AS month_start, pulocationid AS pickup_zone,
           dolocationid AS dropoff_zone, count(*) AS total_trips, coalesce(sum(total_amount), 0) AS total_revenue
    FROM facts WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start
                                 ORDER BY total_revenue DESC, pickup_zone, dropoff_zone)::INT AS route_rank
    FROM routes
)
SELECT r.month_start, r.route_rank, r.pickup_zone, r.dropoff_zone, a.zone_name AS pickup_name,
       b.zone_name AS dropoff_name, r.total_trips, r.total_revenue, p.route_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.month_start + INTERVAL 1 MONTH = r.month_start
                  AND p.pickup_zone = r.pickup_zone AND p.dropoff_zone = r.dropoff_zone
LEFT JOIN city_zones a ON a.location_id = r.pickup_zone
LEFT JOIN city_zones b ON b.location_id = r.dropoff_zone
WHERE r.route_rank <= 10
