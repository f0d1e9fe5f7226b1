WITH days AS (
    SELECT (landed_at::DATE - tpep_dropoff_datetime::DATE)::INT AS days_late, count(DISTINCT record_id) AS records
    FROM metered_deliveries WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY ALL
)
SELECT *, round(10000 * sum(records) OVER (ORDER BY days_late) / sum(records) OVER ())::BIGINT * 0.01 AS landed_pct FROM days
