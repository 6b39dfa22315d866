-- Trailing 7 days by date up to 2024-02-25 12:00: per zone name, date, hour.
SELECT z.zone AS zone, CAST(t.pickup_datetime AS DATE) AS trip_date, CAST(hour(t.pickup_datetime) AS INTEGER) AS trip_hour,
       CAST(COUNT(*) AS BIGINT) AS trips, CAST(CASE WHEN COUNT(t.fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.fare_amount)) // (200 * COUNT(t.fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(SUM(t.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM loaded_trips t LEFT JOIN taxi_zones z ON t.pickup_location_id = z.location_id
WHERE t.pickup_datetime >= TIMESTAMP '2024-02-19 00:00:00' GROUP BY 1, 2, 3 ORDER BY total_revenue DESC
