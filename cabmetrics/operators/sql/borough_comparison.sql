-- Trailing 30 days by date: per pickup borough and date.
SELECT z.borough AS borough, CAST(t.pickup_datetime AS DATE) AS trip_date, CAST(COUNT(*) AS BIGINT) AS trip_count,
       CAST(CASE WHEN COUNT(t.fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.fare_amount)) // (200 * COUNT(t.fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(CASE WHEN COUNT(t.tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.tip_amount)) // (200 * COUNT(t.tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip, CAST(SUM(t.total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(CASE WHEN COUNT(t.trip_duration_minutes) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.trip_duration_minutes * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.trip_duration_minutes)) // (200 * COUNT(t.trip_duration_minutes))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_duration, CAST(CASE WHEN COUNT(t.passenger_count) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.passenger_count * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.passenger_count * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.passenger_count)) // (200 * COUNT(t.passenger_count))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_passengers
FROM loaded_trips t LEFT JOIN taxi_zones z ON t.pickup_location_id = z.location_id WHERE t.pickup_datetime >= TIMESTAMP '2024-01-27 00:00:00' GROUP BY 1, 2 ORDER BY total_revenue DESC
