WITH checked AS (
    SELECT *, total_amount - coalesce(list_sum([fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                                                improvement_surcharge, congestion_surcharge, airport_fee]), 0) AS difference
    FROM facts WHERE total_amount IS NOT NULL
)
SELECT raw_vendor_id AS vendor_id, pickup_year, pickup_month, count(*) AS checked_trips,
       count(*) FILTER (difference <> 0) AS mismatched_trips, sum(difference) AS net_difference
FROM checked GROUP BY ALL
