-- Tipping per stored payment type name.
SELECT p.payment_type_name, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(CASE WHEN COUNT(t.tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.tip_amount)) // (200 * COUNT(t.tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip,
       CAST(CASE WHEN COUNT(t.tip_amount) > 0 AND COUNT(t.fare_amount) > 0 AND SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) <> 0 THEN CAST(SIGN((CAST(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount) * 10000)) * SIGN((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.tip_amount))) * ((2 * ABS((CAST(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount) * 10000)) + ABS((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.tip_amount)))) // (2 * ABS((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.tip_amount))))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS tip_percentage,
       CAST(MAX(t.tip_amount) AS DECIMAL(10,2)) AS max_tip, CAST(MIN(t.tip_amount) AS DECIMAL(10,2)) AS min_tip
FROM loaded_trips t LEFT JOIN payment_types p ON t.payment_type = p.payment_type_id
GROUP BY 1 ORDER BY avg_tip DESC
