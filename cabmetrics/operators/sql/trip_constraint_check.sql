-- Violations per declared rule of the trip table.
SELECT rule, violations, violations = 0 AS passed FROM (
SELECT 'not_null:trip_id' AS rule, CAST(COUNT(*) FILTER (WHERE trip_id IS NULL) AS BIGINT) AS violations FROM loaded_trips
UNION ALL SELECT 'not_null:vendor_id' AS rule, CAST(COUNT(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS violations FROM loaded_trips
UNION ALL SELECT 'not_null:pickup_datetime' AS rule, CAST(COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS violations FROM loaded_trips
UNION ALL SELECT 'not_null:dropoff_datetime' AS rule, CAST(COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) AS BIGINT) AS violations FROM loaded_trips
UNION ALL SELECT 'not_null:passenger_count' AS rule, CAST(COUNT(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS violations FROM loaded_trips
UNION ALL SELECT 'not_null:payment_type' AS rule, CAST(COUNT(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS violations FROM loaded_trips
UNION ALL SELECT 'not_null:fare_amount' AS rule, CAST(COUNT(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS violations FROM loaded_trips
UNION ALL SELECT 'not_null:total_amount' AS rule, CAST(COUNT(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS violations FROM loaded_trips
UNION ALL SELECT 'not_null:pickup_month' AS rule, CAST(COUNT(*) FILTER (WHERE pickup_month IS NULL) AS BIGINT) AS violations FROM loaded_trips
UNION ALL SELECT 'range:trip_distance', CAST(COUNT(*) FILTER (WHERE ABS(trip_distance) >= 100000000) AS BIGINT) FROM loaded_trips
UNION ALL SELECT 'range:fare_amount', CAST(COUNT(*) FILTER (WHERE ABS(fare_amount) >= 100000000) AS BIGINT) FROM loaded_trips
UNION ALL SELECT 'range:extra', CAST(COUNT(*) FILTER (WHERE ABS(extra) >= 100000000) AS BIGINT) FROM loaded_trips
UNION ALL SELECT 'range:mta_tax', CAST(COUNT(*) FILTER (WHERE ABS(mta_tax) >= 100000000) AS BIGINT) FROM loaded_trips
UNION ALL SELECT 'range:tip_amount', CAST(COUNT(*) FILTER (WHERE ABS(tip_amount) >= 100000000) AS BIGINT) FROM loaded_trips
UNION ALL SELECT 'range:tolls_amount', CAST(COUNT(*) FILTER (WHERE ABS(tolls_amount) >= 100000000) AS BIGINT) FROM loaded_trips
UNION ALL SELECT 'range:total_amount', CAST(COUNT(*) FILTER (WHERE ABS(total_amount) >= 100000000) AS BIGINT) FROM loaded_trips
UNION ALL SELECT 'range:congestion_surcharge', CAST(COUNT(*) FILTER (WHERE ABS(congestion_surcharge) >= 100000000) AS BIGINT) FROM loaded_trips
UNION ALL SELECT 'range:airport_fee', CAST(COUNT(*) FILTER (WHERE ABS(airport_fee) >= 100000000) AS BIGINT) FROM loaded_trips
UNION ALL SELECT 'range:revenue_per_minute', CAST(COUNT(*) FILTER (WHERE ABS(revenue_per_minute) >= 1000000) AS BIGINT) FROM loaded_trips
UNION ALL SELECT 'unique:trip_id', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT trip_id, COUNT(*) AS n FROM loaded_trips WHERE trip_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
)
