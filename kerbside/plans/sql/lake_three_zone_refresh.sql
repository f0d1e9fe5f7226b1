SELECT 'raw' AS lake_zone, 'trips' AS dataset, count(*) AS row_count FROM metered_trips
UNION ALL SELECT 'processed', 'trips', count(*) FROM facts
UNION ALL SELECT 'curated', 'daily_revenue', count(DISTINCT pickup_date) FROM facts
UNION ALL SELECT 'curated', 'weekly_revenue', count(DISTINCT pickup_date - isodow(pickup_date)::INT) FROM facts
UNION ALL SELECT 'curated', 'peak_hours', count(DISTINCT pickup_hour) FROM facts
UNION ALL SELECT 'curated', 'payment_distribution', count(DISTINCT payment_type_desc) FROM facts
UNION ALL SELECT 'curated', 'trip_duration',
    count(DISTINCT CASE WHEN seconds <= 300 THEN 1 WHEN seconds BETWEEN 360 AND 900 THEN 2
                        WHEN seconds BETWEEN 960 AND 1800 THEN 3 WHEN seconds BETWEEN 1860 AND 3600 THEN 4 ELSE 5 END)
    FROM facts
UNION ALL SELECT 'curated', 'top_routes', least(count(*), 50)
    FROM (SELECT 1 FROM facts WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
          GROUP BY pu_location_id, do_location_id HAVING count(*) > 100)
