-- Top 20 zone-name routes by fare per minute among routes with over 100 trips.
SELECT pz.zone AS pickup_zone, dz.zone AS dropoff_zone, CAST(COUNT(*) AS BIGINT) AS route_frequency,
       (CAST(SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT)) AS DOUBLE) / NULLIF(CAST(COUNT(t.trip_duration_minutes) AS DOUBLE) * 100, 0)) AS avg_duration, (CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS DOUBLE) / NULLIF(CAST(COUNT(t.fare_amount) AS DOUBLE) * 100, 0)) AS avg_fare,
       CAST(CASE WHEN COUNT(t.fare_amount) > 0 AND COUNT(t.trip_duration_minutes) > 0 AND SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT)) <> 0 THEN CAST(SIGN((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.trip_duration_minutes) * 100)) * SIGN((CAST(SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount))) * ((2 * ABS((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.trip_duration_minutes) * 100)) + ABS((CAST(SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount)))) // (2 * ABS((CAST(SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount))))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS revenue_per_minute
FROM loaded_trips t
LEFT JOIN taxi_zones pz ON t.pickup_location_id = pz.location_id
LEFT JOIN taxi_zones dz ON t.dropoff_location_id = dz.location_id
WHERE t.trip_duration_minutes BETWEEN 5 AND 120
GROUP BY 1, 2
HAVING COUNT(*) > 100
ORDER BY revenue_per_minute DESC, route_frequency DESC, pickup_zone ASC NULLS FIRST, dropoff_zone ASC NULLS FIRST
LIMIT 20
