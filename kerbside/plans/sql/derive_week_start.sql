SELECT pickup_date - (isodow(pickup_date) - 1)::INT AS week_start, count(*) AS records
FROM enriched WHERE scope = 'initial' GROUP BY ALL
