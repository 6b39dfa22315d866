-- Trips more than 3 population standard deviations from their zone's mean total.
WITH z AS (
    SELECT pickup_location_id, AVG(CAST(total_amount AS DOUBLE)) AS m, STDDEV_POP(CAST(total_amount AS DOUBLE)) AS s
    FROM loaded_trips WHERE pickup_location_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1
), a AS (
    SELECT t.trip_id AS id, t.pickup_datetime, t.pickup_location_id AS zone_id, t.total_amount AS fare,
           t.trip_distance, t.payment_type, ABS(CAST(t.total_amount AS DOUBLE) - z.m) / z.s AS score
    FROM loaded_trips t JOIN z ON t.pickup_location_id = z.pickup_location_id
    WHERE z.s > 0 AND ABS(CAST(t.total_amount AS DOUBLE) - z.m) / z.s > 3
)
SELECT id, pickup_datetime, zone_id, fare, trip_distance, payment_type, ROUND(score, 2) AS z_score
FROM a ORDER BY z_score DESC, id ASC LIMIT 1000
