SELECT 'trips' AS tablename, 'pickup_date' AS sortkey1, 'KEY(pickup_date)' AS diststyle,
       count(*) AS total_records, count(DISTINCT pickup_date) AS unique_days
FROM facts
