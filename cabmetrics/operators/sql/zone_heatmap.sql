-- Rollup: per pickup zone id with trips (NULL as -1).
WITH a AS (
    SELECT CAST(COALESCE(pickup_location_id, -1) AS INTEGER) AS location_id, CAST(COUNT(*) AS BIGINT) AS total_trips,
           CAST(CASE WHEN COUNT(fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(fare_amount)) // (200 * COUNT(fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(SUM(total_amount) AS DECIMAL(15,2)) AS total_revenue, CAST(CASE WHEN COUNT(tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(tip_amount)) // (200 * COUNT(tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip,
           CAST(COUNT(DISTINCT CAST(pickup_datetime AS DATE)) AS INTEGER) AS days_active,
           CAST(MAX(fare_amount) AS DECIMAL(10,2)) AS max_fare, CAST(MIN(fare_amount) AS DECIMAL(10,2)) AS min_fare
    FROM loaded_trips GROUP BY 1
)
SELECT a.location_id, CASE WHEN z.location_id IS NULL THEN 'Unmatched' ELSE z.zone END AS zone, CASE WHEN z.location_id IS NULL THEN 'Unmatched' ELSE z.borough END AS borough, a.total_trips, a.avg_fare,
       a.total_revenue, a.avg_tip, a.days_active, a.max_fare, a.min_fare, TIMESTAMPTZ '2024-07-01 02:00:00+00' AS last_updated
FROM a LEFT JOIN taxi_zones z ON a.location_id = z.location_id
