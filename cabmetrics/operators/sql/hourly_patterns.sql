-- Per hour and weekday: trips, revenue, mean duration.
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, dayname(pickup_datetime) AS day_name, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(CASE WHEN COUNT(trip_duration_minutes) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * 10 + 100 * COUNT(trip_duration_minutes)) // (200 * COUNT(trip_duration_minutes))) AS DECIMAL(38,0)) * 0.1 END AS DECIMAL(10,1)) AS avg_duration_mins
FROM loaded_trips GROUP BY 1, 2
