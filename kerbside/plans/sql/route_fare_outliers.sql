WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS n, list(fare_amount ORDER BY fare_amount) AS sorted
    FROM facts WHERE fare_amount IS NOT NULL GROUP BY ALL HAVING n >= 30
), limits AS (
    SELECT pulocationid, dolocationid,
           4 * sorted[(3 * n + 3) // 4] - 3 * sorted[(n + 3) // 4] AS fare_limit
    FROM routes
)
SELECT raw_vendor_id AS vendor_id, tpep_pickup_datetime, pulocationid, dolocationid, fare_amount, fare_limit
FROM facts JOIN limits USING (pulocationid, dolocationid) WHERE fare_amount > fare_limit
