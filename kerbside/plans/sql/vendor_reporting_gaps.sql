WITH pickups AS (
    SELECT DISTINCT vendor_id, date_trunc('second', tpep_pickup_datetime) AS gap_end
    FROM metered_trips WHERE vendor_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
), pairs AS (
    SELECT vendor_id, lag(gap_end) OVER (PARTITION BY vendor_id ORDER BY gap_end) AS gap_start, gap_end FROM pickups
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds FROM pairs WHERE gap_seconds > 21600
