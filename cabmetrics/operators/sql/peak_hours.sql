-- Trailing 30 days by timestamp: per hour and weekday, busiest first.
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, dayname(pickup_datetime) AS day_name, CAST(COUNT(*) AS BIGINT) AS trip_volume,
       CAST(CASE WHEN COUNT(trip_duration_minutes) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * 100 + 100 * COUNT(trip_duration_minutes)) // (200 * COUNT(trip_duration_minutes))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_duration, CAST(CASE WHEN COUNT(fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(fare_amount)) // (200 * COUNT(fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(CASE WHEN COUNT(tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(tip_amount)) // (200 * COUNT(tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM loaded_trips WHERE pickup_datetime >= TIMESTAMP '2024-01-26 12:00:00' GROUP BY 1, 2 ORDER BY trip_volume DESC
