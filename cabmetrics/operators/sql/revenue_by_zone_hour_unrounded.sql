-- The zone-hour revenue report with unrounded mean fare.
SELECT z.zone AS zone, CAST(t.pickup_datetime AS DATE) AS date, CAST(hour(t.pickup_datetime) AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS trips, (CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS DOUBLE) / NULLIF(CAST(COUNT(t.fare_amount) AS DOUBLE) * 100, 0)) AS avg_fare, CAST(SUM(t.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM loaded_trips t LEFT JOIN taxi_zones z ON t.pickup_location_id = z.location_id
WHERE t.pickup_datetime >= TIMESTAMP '2024-02-19 00:00:00' GROUP BY 1, 2, 3 ORDER BY total_revenue DESC
