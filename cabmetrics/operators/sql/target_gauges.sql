-- Tip percentage, revenue per trip and on-time rate against targets 15, 25 and 90.
WITH a AS (
    SELECT CAST(CASE WHEN COUNT(tip_amount) > 0 AND COUNT(fare_amount) > 0 AND SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) <> 0 THEN CAST(SIGN((CAST(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(fare_amount) * 10000)) * SIGN((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount))) * ((2 * ABS((CAST(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(fare_amount) * 10000)) + ABS((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount)))) // (2 * ABS((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount))))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS tip_percentage,
           CAST(CASE WHEN COUNT(*) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(total_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(total_amount * 100) AS HUGEINT))) + COUNT(*)) // (2 * COUNT(*))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS revenue_per_trip,
           CAST(CASE WHEN COUNT(trip_duration_minutes) > 0 THEN CAST(((2 * CAST(COUNT(*) FILTER (WHERE trip_duration_minutes <= 30) AS HUGEINT) * 100 * 100 + COUNT(trip_duration_minutes)) // (2 * COUNT(trip_duration_minutes))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS on_time_rate
    FROM loaded_trips
)
SELECT 'tip_percentage' AS metric, tip_percentage AS actual, CAST(15 AS DECIMAL(10,2)) AS target, tip_percentage >= 15 AS met FROM a
UNION ALL SELECT 'revenue_per_trip', revenue_per_trip, CAST(25 AS DECIMAL(10,2)), revenue_per_trip >= 25 FROM a
UNION ALL SELECT 'on_time_rate', on_time_rate, CAST(90 AS DECIMAL(10,2)), on_time_rate >= 90 FROM a
