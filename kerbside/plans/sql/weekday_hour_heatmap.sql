WITH week AS (
    SELECT (n // 24 + 1)::INT AS pickup_day, (n % 24)::INT AS pickup_hour FROM range(168) hours(n)
), cells AS (
    SELECT pickup_day, pickup_hour, count(seconds) AS total_trips,
           round(sum(total_amount) * 100 / count(total_amount))::BIGINT * 0.01 AS avg_fare
    FROM week LEFT JOIN facts USING (pickup_day, pickup_hour) GROUP BY ALL
)
SELECT *, round(10000 * total_trips / nullif(sum(total_trips) OVER (PARTITION BY pickup_day), 0))::BIGINT * 0.01 AS day_share
FROM cells
