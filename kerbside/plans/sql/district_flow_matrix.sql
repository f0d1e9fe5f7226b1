WITH flows AS (
    SELECT coalesce(a.district, 'Unknown') AS pickup_district, coalesce(b.district, 'Unknown') AS dropoff_district,
           count(*) AS total_trips, sum(total_amount) AS total_revenue
    FROM facts
    LEFT JOIN city_zones a ON a.location_id = pulocationid
    LEFT JOIN city_zones b ON b.location_id = dolocationid
    GROUP BY ALL
)
SELECT *, total_trips / sum(total_trips) OVER (PARTITION BY pickup_district) AS origin_share FROM flows
