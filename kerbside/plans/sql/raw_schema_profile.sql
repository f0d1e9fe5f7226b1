WITH filled AS (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM metered_trips)
    ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE n
), described AS (
    SELECT column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE metered_trips)
)
SELECT column_name, place::INT AS ordinal_position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS data_type,
       row_count, row_count - n AS null_count
FROM described JOIN filled USING (column_name)
