-- Every lookup zone with its pickup count.
SELECT CAST(z.location_id AS INTEGER) AS location_id, z.zone, z.borough, CAST(COUNT(t.pickup_location_id) AS BIGINT) AS trips
FROM taxi_zones z LEFT JOIN loaded_trips t ON t.pickup_location_id = z.location_id
GROUP BY 1, 2, 3
