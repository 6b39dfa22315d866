-- Per pickup date: trips, revenue, mean total, mean tip percentage.
SELECT CAST(pickup_datetime AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(CASE WHEN COUNT(total_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(total_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(total_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(total_amount)) // (200 * COUNT(total_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(CASE WHEN COUNT(CASE WHEN tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount <> 0 THEN (CAST(ROUND(tip_amount * 100) AS HUGEINT) * 100 * CAST('100000000000000000000' AS HUGEINT)) // CAST(ROUND(fare_amount * 100) AS HUGEINT) END) > 0 THEN CAST(SIGN(SUM(CASE WHEN tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount <> 0 THEN (CAST(ROUND(tip_amount * 100) AS HUGEINT) * 100 * CAST('100000000000000000000' AS HUGEINT)) // CAST(ROUND(fare_amount * 100) AS HUGEINT) END)) * ((2 * ABS(SUM(CASE WHEN tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount <> 0 THEN (CAST(ROUND(tip_amount * 100) AS HUGEINT) * 100 * CAST('100000000000000000000' AS HUGEINT)) // CAST(ROUND(fare_amount * 100) AS HUGEINT) END)) * 10 + COUNT(CASE WHEN tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount <> 0 THEN (CAST(ROUND(tip_amount * 100) AS HUGEINT) * 100 * CAST('100000000000000000000' AS HUGEINT)) // CAST(ROUND(fare_amount * 100) AS HUGEINT) END) * CAST('100000000000000000000' AS HUGEINT)) // (2 * COUNT(CASE WHEN tip_amount IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount <> 0 THEN (CAST(ROUND(tip_amount * 100) AS HUGEINT) * 100 * CAST('100000000000000000000' AS HUGEINT)) // CAST(ROUND(fare_amount * 100) AS HUGEINT) END) * CAST('100000000000000000000' AS HUGEINT))) AS DECIMAL(38,0)) * 0.1 END AS DECIMAL(10,1)) AS avg_tip_pct
FROM loaded_trips GROUP BY 1 ORDER BY 1
