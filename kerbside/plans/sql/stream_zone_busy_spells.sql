WITH marked AS (
    SELECT pulocationid AS location_id, pickup_datetime AS pickup,
           (pickup <= lag(pickup_datetime) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime)
                      + INTERVAL 600 SECOND) IS NOT TRUE AS opens
    FROM ride_hail_trips WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY location_id ORDER BY pickup) AS spell FROM marked
)
SELECT location_id, min(pickup) AS spell_start, max(pickup) AS spell_end, count(*) AS total_trips
FROM numbered GROUP BY location_id, spell
