-- Zone lookup names that merge or split zone reports, with the pickups each affects.
WITH z AS (
    SELECT CAST(location_id AS INTEGER) AS location_id, borough, zone,
           COUNT(*) OVER (PARTITION BY zone) AS same, COUNT(*) OVER (PARTITION BY lower(trim(zone))) AS alike
    FROM taxi_zones
), i AS (
    SELECT location_id, borough, zone, 'missing_name' AS issue FROM z WHERE zone IS NULL
    UNION ALL SELECT location_id, borough, zone, 'shared_name' FROM z WHERE zone IS NOT NULL AND same > 1
    UNION ALL SELECT location_id, borough, zone, 'near_duplicate' FROM z WHERE zone IS NOT NULL AND alike > same
    UNION ALL SELECT location_id, borough, zone, 'stray_spaces' FROM z WHERE zone <> trim(zone)
), p AS (SELECT pickup_location_id, COUNT(*) AS trips FROM loaded_trips WHERE pickup_location_id IS NOT NULL GROUP BY 1)
SELECT i.location_id, i.borough, i.zone, i.issue, CAST(COALESCE(p.trips, 0) AS BIGINT) AS trips
FROM i LEFT JOIN p ON p.pickup_location_id = i.location_id
