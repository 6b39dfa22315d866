-- Rollup: zone-name routes with over 50 trips of 5-120 minutes.
SELECT CASE WHEN pz.location_id IS NULL THEN 'Unmatched' ELSE pz.zone END AS pickup_zone, CASE WHEN dz.location_id IS NULL THEN 'Unmatched' ELSE dz.zone END AS dropoff_zone,
       MIN(CASE WHEN pz.location_id IS NULL THEN 'Unmatched' ELSE pz.borough END) AS pickup_borough, MIN(CASE WHEN dz.location_id IS NULL THEN 'Unmatched' ELSE dz.borough END) AS dropoff_borough,
       CAST(COUNT(*) AS BIGINT) AS route_frequency, CAST(CASE WHEN COUNT(t.trip_distance) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.trip_distance * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.trip_distance * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.trip_distance)) // (200 * COUNT(t.trip_distance))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_distance,
       CAST(CASE WHEN COUNT(t.trip_duration_minutes) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.trip_duration_minutes)) // (200 * COUNT(t.trip_duration_minutes))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_duration_minutes, CAST(CASE WHEN COUNT(t.fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.fare_amount)) // (200 * COUNT(t.fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(CASE WHEN COUNT(t.tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.tip_amount)) // (200 * COUNT(t.tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip,
       CAST(CASE WHEN COUNT(t.fare_amount) > 0 AND COUNT(t.trip_duration_minutes) > 0 AND SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT)) <> 0 THEN CAST(SIGN((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.trip_duration_minutes) * 10000)) * SIGN((CAST(SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount))) * ((2 * ABS((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.trip_duration_minutes) * 10000)) + ABS((CAST(SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount)))) // (2 * ABS((CAST(SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount))))) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(10,4)) AS revenue_per_minute, CAST(SUM(t.total_amount) AS DECIMAL(15,2)) AS total_route_revenue,
       CAST(COUNT(DISTINCT CAST(t.pickup_datetime AS DATE)) AS INTEGER) AS days_active, TIMESTAMPTZ '2024-07-01 02:00:00+00' AS last_updated
FROM loaded_trips t
LEFT JOIN taxi_zones pz ON t.pickup_location_id = pz.location_id
LEFT JOIN taxi_zones dz ON t.dropoff_location_id = dz.location_id
WHERE t.trip_duration_minutes BETWEEN 5 AND 120
GROUP BY 1, 2
HAVING COUNT(*) > 50
