-- One row per distinct trip, the copy with the smallest key.
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount, congestion_surcharge, airport_fee, trip_duration_minutes, revenue_per_minute, pickup_month ORDER BY trip_id) AS rn FROM loaded_trips) WHERE rn = 1
