-- Trips that start and end per zone and hour of day; a missing zone is a group of its own.
WITH starts AS (
    SELECT pickup_location_id AS id, hour(pickup_datetime) AS hour, COUNT(*) AS n FROM loaded_trips GROUP BY ALL
), ends AS (
    SELECT dropoff_location_id AS id, hour(dropoff_datetime) AS hour, COUNT(*) AS n FROM loaded_trips GROUP BY ALL
), both_ends AS (
    SELECT COALESCE(s.id, e.id) AS location_id, CAST(COALESCE(s.hour, e.hour) AS INTEGER) AS hour,
           COALESCE(s.n, 0) AS pickups, COALESCE(e.n, 0) AS dropoffs
    FROM starts s FULL JOIN ends e ON s.id IS NOT DISTINCT FROM e.id AND s.hour IS NOT DISTINCT FROM e.hour
)
SELECT b.location_id, b.hour, z.zone, z.borough, b.pickups, b.dropoffs, b.dropoffs - b.pickups AS net_arrivals
FROM both_ends b LEFT JOIN taxi_zones z ON z.location_id = b.location_id
