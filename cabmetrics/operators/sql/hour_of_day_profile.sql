-- Per pickup hour: volume and unrounded means.
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS trip_volume, (CAST(SUM(CAST(ROUND(trip_duration_minutes * 100) AS HUGEINT)) AS DOUBLE) / NULLIF(CAST(COUNT(trip_duration_minutes) AS DOUBLE) * 100, 0)) AS avg_duration,
       (CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS DOUBLE) / NULLIF(CAST(COUNT(fare_amount) AS DOUBLE) * 100, 0)) AS avg_fare, (CAST(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT)) AS DOUBLE) / NULLIF(CAST(COUNT(tip_amount) AS DOUBLE) * 100, 0)) AS avg_tip
FROM loaded_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
