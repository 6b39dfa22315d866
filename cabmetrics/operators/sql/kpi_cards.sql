-- KPI cards as of 2024-02-25 12:00.
SELECT CAST(COUNT(*) FILTER (WHERE pickup_datetime >= TIMESTAMP '2024-02-24 12:00:00' AND pickup_datetime <= TIMESTAMP '2024-02-25 12:00:00') AS BIGINT) AS trips_24h,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE pickup_datetime >= TIMESTAMP '2024-02-24 12:00:00' AND pickup_datetime <= TIMESTAMP '2024-02-25 12:00:00'), 0) AS DECIMAL(20,2)) AS revenue_24h,
       CAST(CASE WHEN COUNT(fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(fare_amount)) // (200 * COUNT(fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(CASE WHEN COUNT(tip_amount) > 0 AND COUNT(fare_amount) > 0 AND SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) <> 0 THEN CAST(SIGN((CAST(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(fare_amount) * 10000)) * SIGN((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount))) * ((2 * ABS((CAST(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(fare_amount) * 10000)) + ABS((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount)))) // (2 * ABS((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount))))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS tip_percentage,
       CAST(COUNT(DISTINCT pickup_location_id) AS BIGINT) AS active_zones, CAST(CASE WHEN COUNT(trip_duration_minutes) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * 100 + 100 * COUNT(trip_duration_minutes)) // (200 * COUNT(trip_duration_minutes))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_duration
FROM loaded_trips
