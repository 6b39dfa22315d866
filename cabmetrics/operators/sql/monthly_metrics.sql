-- Rollup: per pickup calendar month.
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       strftime(pickup_datetime, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS trip_volume,
       CAST(day(last_day(make_date(year(pickup_datetime), month(pickup_datetime), 1))) AS INTEGER) AS days_in_month,
       CAST(CASE WHEN COUNT(trip_distance) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_distance * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_distance * 100) AS HUGEINT))) * 100 + 100 * COUNT(trip_distance)) // (200 * COUNT(trip_distance))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_distance, CAST(CASE WHEN COUNT(trip_duration_minutes) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT))) * 100 + 100 * COUNT(trip_duration_minutes)) // (200 * COUNT(trip_duration_minutes))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_duration,
       CAST(SUM(total_amount) AS DECIMAL(15,2)) AS total_revenue, CAST(CASE WHEN COUNT(fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(fare_amount)) // (200 * COUNT(fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(CASE WHEN COUNT(tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(tip_amount)) // (200 * COUNT(tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip,
       CAST(CASE WHEN COUNT(passenger_count) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(passenger_count * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(passenger_count * 100) AS HUGEINT))) * 100 + 100 * COUNT(passenger_count)) // (200 * COUNT(passenger_count))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_passengers,
       CAST(CAST(CASE WHEN COUNT(*) > 0 THEN CAST(((2 * CAST(COUNT(*) FILTER (WHERE payment_type = 1) AS HUGEINT) * 100 * 1 + COUNT(*)) // (2 * COUNT(*))) AS DECIMAL(38,0)) * 1 END AS DECIMAL(10,0)) AS BIGINT) AS credit_card_pct,
       CAST(CAST(CASE WHEN COUNT(*) > 0 THEN CAST(((2 * CAST(COUNT(*) FILTER (WHERE payment_type = 2) AS HUGEINT) * 100 * 1 + COUNT(*)) // (2 * COUNT(*))) AS DECIMAL(38,0)) * 1 END AS DECIMAL(10,0)) AS BIGINT) AS cash_pct, TIMESTAMPTZ '2024-07-01 02:00:00+00' AS last_updated
FROM loaded_trips GROUP BY 1, 2, 3, 5
