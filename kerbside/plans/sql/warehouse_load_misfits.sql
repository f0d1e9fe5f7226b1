WITH amounts AS (
    UNPIVOT (SELECT COLUMNS('distance|amount|extra|tax|surcharge|fee|revenue') FROM trips) ON COLUMNS(*)
), codes AS (
    UNPIVOT (SELECT vendor_id, pulocationid, dolocationid, rate_code_id, payment_type FROM trips) ON COLUMNS(*)
), misfits AS (
    SELECT name FROM amounts WHERE NOT abs(value) < 99999999.995
    UNION ALL SELECT name FROM codes WHERE value NOT BETWEEN -2147483648 AND 2147483647
    UNION ALL SELECT 'store_and_fwd_flag' FROM trips WHERE length(store_and_fwd_flag) > 3
)
SELECT name AS column_name, count(*) AS misfit_values FROM misfits GROUP BY ALL
