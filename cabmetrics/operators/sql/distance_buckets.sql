-- Per distance rounded to a tenth of a mile.
SELECT CAST(ROUND(trip_distance, 1) AS DECIMAL(10,1)) AS distance_bucket, CAST(COUNT(*) AS BIGINT) AS trip_count,
       CAST(CASE WHEN COUNT(fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(fare_amount)) // (200 * COUNT(fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(CASE WHEN COUNT(tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(tip_amount)) // (200 * COUNT(tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip, CAST(CASE WHEN COUNT(trip_duration_minutes) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * 100 + 100 * COUNT(trip_duration_minutes)) // (200 * COUNT(trip_duration_minutes))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_duration,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue, CAST(CASE WHEN COUNT(passenger_count) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(passenger_count * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(passenger_count * 100) AS HUGEINT))) * 100 + 100 * COUNT(passenger_count)) // (200 * COUNT(passenger_count))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_passengers
FROM loaded_trips WHERE trip_distance > 0 GROUP BY 1 ORDER BY 1
