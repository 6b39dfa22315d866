-- Rollup: per pickup date and hour.
SELECT CAST(pickup_datetime AS DATE) AS trip_date, CAST(hour(pickup_datetime) AS INTEGER) AS trip_hour, dayname(CAST(pickup_datetime AS DATE)) AS day_name, CAST(dayofweek(CAST(pickup_datetime AS DATE)) + 1 AS INTEGER) AS day_of_week,
       CAST(COUNT(*) AS BIGINT) AS trip_volume, CAST(CASE WHEN COUNT(trip_distance) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_distance * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_distance * 100) AS HUGEINT))) * 100 + 100 * COUNT(trip_distance)) // (200 * COUNT(trip_distance))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_distance, CAST(CASE WHEN COUNT(trip_duration_minutes) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * 100 + 100 * COUNT(trip_duration_minutes)) // (200 * COUNT(trip_duration_minutes))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_duration_minutes,
       CAST(CASE WHEN COUNT(fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(fare_amount)) // (200 * COUNT(fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(CASE WHEN COUNT(tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(tip_amount)) // (200 * COUNT(tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip, CAST(SUM(total_amount) AS DECIMAL(15,2)) AS total_revenue,
       CAST(CASE WHEN COUNT(passenger_count) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(passenger_count * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(passenger_count * 100) AS HUGEINT))) * 100 + 100 * COUNT(passenger_count)) // (200 * COUNT(passenger_count))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_passengers, CAST(COUNT(DISTINCT pickup_location_id) AS INTEGER) AS unique_zones,
       CAST(CASE WHEN COUNT(CASE WHEN tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount <> 0 THEN (CAST(ROUND(tip_amount * 100) AS HUGEINT) * 100 * CAST('100000000000000000000' AS HUGEINT)) // CAST(ROUND(fare_amount * 100) AS HUGEINT) END) > 0 THEN CAST(SIGN(SUM(CASE WHEN tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount <> 0 THEN (CAST(ROUND(tip_amount * 100) AS HUGEINT) * 100 * CAST('100000000000000000000' AS HUGEINT)) // CAST(ROUND(fare_amount * 100) AS HUGEINT) END)) * ((2 * ABS(SUM(CASE WHEN tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount <> 0 THEN (CAST(ROUND(tip_amount * 100) AS HUGEINT) * 100 * CAST('100000000000000000000' AS HUGEINT)) // CAST(ROUND(fare_amount * 100) AS HUGEINT) END)) * 100 + COUNT(CASE WHEN tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount <> 0 THEN (CAST(ROUND(tip_amount * 100) AS HUGEINT) * 100 * CAST('100000000000000000000' AS HUGEINT)) // CAST(ROUND(fare_amount * 100) AS HUGEINT) END) * CAST('100000000000000000000' AS HUGEINT)) // (2 * COUNT(CASE WHEN tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount <> 0 THEN (CAST(ROUND(tip_amount * 100) AS HUGEINT) * 100 * CAST('100000000000000000000' AS HUGEINT)) // CAST(ROUND(fare_amount * 100) AS HUGEINT) END) * CAST('100000000000000000000' AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip_percentage, TIMESTAMPTZ '2024-07-01 02:00:00+00' AS last_updated
FROM loaded_trips GROUP BY 1, 2
