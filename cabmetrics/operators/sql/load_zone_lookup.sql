-- The zone lookup with its declared columns.
SELECT CAST(location_id AS INTEGER) AS location_id, borough, zone, service_zone FROM taxi_zones
