-- Tipping per numeric payment code.
SELECT payment_type, CAST(COUNT(*) AS BIGINT) AS transactions, (CAST(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT)) AS DOUBLE) / NULLIF(CAST(COUNT(tip_amount) AS DOUBLE) * 100, 0)) AS avg_tip,
       CAST(CASE WHEN COUNT(tip_amount) > 0 AND COUNT(fare_amount) > 0 AND SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) <> 0 THEN CAST(SIGN((CAST(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(fare_amount) * 10000)) * SIGN((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount))) * ((2 * ABS((CAST(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(fare_amount) * 10000)) + ABS((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount)))) // (2 * ABS((CAST(SUM(CAST(ROUND(fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(tip_amount))))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS tip_percentage, CAST(MAX(tip_amount) AS DECIMAL(10,2)) AS max_tip
FROM loaded_trips GROUP BY 1 ORDER BY avg_tip DESC
