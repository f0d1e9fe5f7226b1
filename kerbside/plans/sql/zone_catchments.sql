WITH RECURSIVE links AS (
    SELECT pulocationid AS origin, dolocationid AS destination, count(*) AS rides
    FROM ride_hail_trips WHERE pulocationid <> dolocationid GROUP BY ALL
), ties AS (
    SELECT origin, first(destination ORDER BY rides DESC, destination) AS destination FROM links GROUP BY ALL
), neighbours AS (
    SELECT origin AS zone, destination AS other FROM ties UNION SELECT destination, origin FROM ties
), reached AS (
    SELECT zone, zone AS other FROM (SELECT origin AS zone FROM links UNION SELECT destination FROM links)
    UNION
    SELECT r.zone, n.other FROM reached r JOIN neighbours n ON n.zone = r.other
)
SELECT zone AS location_id, destination AS main_destination, min(other) AS catchment_id, count(*) AS catchment_zones
FROM reached LEFT JOIN ties ON origin = zone GROUP BY ALL
