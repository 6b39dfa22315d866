-- Rollup: per pickup date and pickup zone id (NULL as -1).
WITH a AS (
    SELECT CAST(pickup_datetime AS DATE) AS trip_date, CAST(COALESCE(pickup_location_id, -1) AS INTEGER) AS pickup_location_id,
           CAST(COUNT(*) AS BIGINT) AS total_trips, CAST(CASE WHEN COUNT(trip_distance) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_distance * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_distance * 100) AS HUGEINT))) * 100 + 100 * COUNT(trip_distance)) // (200 * COUNT(trip_distance))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_distance,
           CAST(CASE WHEN COUNT(trip_duration_minutes) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * 100 + 100 * COUNT(trip_duration_minutes)) // (200 * COUNT(trip_duration_minutes))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_duration_minutes, CAST(CASE WHEN COUNT(fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(fare_amount)) // (200 * COUNT(fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare,
           CAST(CASE WHEN COUNT(tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(tip_amount)) // (200 * COUNT(tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip, CAST(SUM(total_amount) AS DECIMAL(15,2)) AS total_revenue,
           CAST(CASE WHEN COUNT(*) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(total_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(total_amount * 100) AS HUGEINT))) + COUNT(*)) // (2 * COUNT(*))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS revenue_per_trip, CAST(CASE WHEN COUNT(passenger_count) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(passenger_count * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(passenger_count * 100) AS HUGEINT))) * 100 + 100 * COUNT(passenger_count)) // (200 * COUNT(passenger_count))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_passengers,
           CAST(MAX(fare_amount) AS DECIMAL(10,2)) AS max_fare, CAST(MIN(fare_amount) AS DECIMAL(10,2)) AS min_fare,
           CAST(COUNT(*) FILTER (WHERE payment_type = 1) AS BIGINT) AS credit_card_trips,
           CAST(COUNT(*) FILTER (WHERE payment_type = 2) AS BIGINT) AS cash_trips
    FROM loaded_trips GROUP BY 1, 2
)
SELECT a.trip_date, a.pickup_location_id, CASE WHEN z.location_id IS NULL THEN 'Unmatched' ELSE z.zone END AS zone_name, CASE WHEN z.location_id IS NULL THEN 'Unmatched' ELSE z.borough END AS borough,
       a.total_trips, 1 AS days_active, a.avg_distance, a.avg_duration_minutes, a.avg_fare, a.avg_tip, a.total_revenue,
       a.revenue_per_trip, a.avg_passengers, a.max_fare, a.min_fare, a.credit_card_trips, a.cash_trips, TIMESTAMPTZ '2024-07-01 02:00:00+00' AS last_updated
FROM a LEFT JOIN taxi_zones z ON a.pickup_location_id = z.location_id
