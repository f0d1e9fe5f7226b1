SELECT 'hourly_demand' AS panel, count(DISTINCT hour(pickup_datetime)) AS panel_rows, count(pickup_datetime) AS total_trips
    FROM priced_rides
UNION ALL SELECT 'daily_volume', count(DISTINCT pickup_date), count(pickup_date) FROM priced_rides
UNION ALL SELECT 'duration_breakdown',
    count(DISTINCT (trip_seconds >= 600)::INT + (trip_seconds >= 1200)::INT + (trip_seconds > 1800)::INT), count(*)
    FROM priced_rides WHERE trip_seconds > 0
UNION ALL SELECT 'shared_vs_solo', count(DISTINCT shared_flag IS DISTINCT FROM 'Y'), count(*) FROM priced_rides
UNION ALL SELECT 'driver_pay_vs_cut', count(DISTINCT pickup_date), count(pickup_date)
    FROM priced_rides WHERE fare IS NOT NULL AND pay IS NOT NULL
