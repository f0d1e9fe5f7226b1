WITH medians AS (
    SELECT location_id, zone_name, district, count(*) AS total_trips,
           list(per_mile ORDER BY per_mile)[(count(*) + 1) // 2] AS median_revenue_per_mile
    FROM trips JOIN city_zones ON pulocationid = location_id
    WHERE isfinite(per_mile) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY district ORDER BY median_revenue_per_mile DESC)::INT AS district_rank
FROM medians
