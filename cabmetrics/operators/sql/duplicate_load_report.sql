-- Per pickup month: rows, distinct trips and extra copies from repeated loads.
WITH t AS (SELECT pickup_month, COUNT(*) AS n FROM loaded_trips GROUP BY vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount, congestion_surcharge, airport_fee, trip_duration_minutes, revenue_per_minute, pickup_month)
SELECT pickup_month, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_trips,
       CAST(SUM(n - 1) AS BIGINT) AS extra_copies, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS trips_with_copies
FROM t GROUP BY pickup_month ORDER BY pickup_month
