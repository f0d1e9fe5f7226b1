SELECT total_amount, TRY_CAST(total_amount::VARCHAR AS DECIMAL(10,2)) AS rounded_total, count(*) AS records
FROM metered_trips GROUP BY ALL
