-- Per pickup month, newest first.
SELECT strftime(pickup_datetime, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS trip_volume,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS monthly_revenue, CAST(CASE WHEN COUNT(fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(fare_amount)) // (200 * COUNT(fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(CASE WHEN COUNT(tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(tip_amount)) // (200 * COUNT(tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip,
       CAST(CASE WHEN COUNT(passenger_count) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(passenger_count * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(passenger_count * 100) AS HUGEINT))) * 100 + 100 * COUNT(passenger_count)) // (200 * COUNT(passenger_count))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_passengers, CAST(CASE WHEN COUNT(trip_distance) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_distance * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_distance * 100) AS HUGEINT))) * 100 + 100 * COUNT(trip_distance)) // (200 * COUNT(trip_distance))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_distance
FROM loaded_trips GROUP BY 1 ORDER BY 1 DESC NULLS LAST
