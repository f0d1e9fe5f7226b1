WITH measured AS (
    SELECT scope, raw_vendor_id AS vendor_id,
           unnest(['trip_seconds', 'trip_distance', 'fare_amount', 'tip_amount']) AS measure,
           unnest([seconds::DECIMAL(10,2), trip_distance, fare_amount, tip_amount]) AS amount
    FROM all_facts WHERE scope <> 'both'
), running AS (
    SELECT vendor_id, measure, amount,
           count(*) FILTER (scope = 'initial') OVER whole AS history_values,
           count(*) FILTER (scope = 'delivered') OVER whole AS delivered_values,
           count(*) FILTER (scope = 'initial') OVER up_to_here AS history_so_far,
           count(*) FILTER (scope = 'delivered') OVER up_to_here AS delivered_so_far
    FROM measured WHERE amount IS NOT NULL
    WINDOW whole AS (PARTITION BY vendor_id, measure), up_to_here AS (PARTITION BY vendor_id, measure ORDER BY amount)
), gaps AS (
    SELECT *, abs(history_so_far * delivered_values - delivered_so_far * history_values) AS gap,
           nullif(history_values * delivered_values, 0) AS pairs
    FROM running
)
SELECT vendor_id, measure, history_values, delivered_values, gap / pairs AS drift, if(pairs > 0, amount, NULL) AS drift_at
FROM gaps
QUALIFY row_number() OVER (PARTITION BY vendor_id, measure ORDER BY gap DESC, amount) = 1
