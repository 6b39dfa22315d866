-- The five standard metrics per pickup month and payment code.
SELECT pickup_month, payment_type, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(CASE WHEN COUNT(fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(fare_amount)) // (200 * COUNT(fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(CASE WHEN COUNT(tip_amount) > 0 AND COUNT(fare_amount) > 0 AND SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) <> 0 THEN CAST(SIGN((CAST(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(fare_amount) * 10000)) * SIGN((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount))) * ((2 * ABS((CAST(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(fare_amount) * 10000)) + ABS((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount)))) // (2 * ABS((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount))))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS tip_percentage,
       CAST(CASE WHEN COUNT(fare_amount) > 0 AND COUNT(trip_duration_minutes) > 0 AND SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT)) <> 0 THEN CAST(SIGN((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(trip_duration_minutes) * 10000)) * SIGN((CAST(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT)) AS HUGEINT) * COUNT(fare_amount))) * ((2 * ABS((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(trip_duration_minutes) * 10000)) + ABS((CAST(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT)) AS HUGEINT) * COUNT(fare_amount)))) // (2 * ABS((CAST(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT)) AS HUGEINT) * COUNT(fare_amount))))) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(10,4)) AS revenue_per_minute, CAST(CASE WHEN COUNT(trip_duration_minutes) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * 100 + 100 * COUNT(trip_duration_minutes)) // (200 * COUNT(trip_duration_minutes))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_trip_duration
FROM loaded_trips GROUP BY 1, 2
