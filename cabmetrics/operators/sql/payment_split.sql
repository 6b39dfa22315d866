-- Per payment code: fixed label, trips, revenue, mean tip.
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'App or digital' ELSE 'Other' END AS payment_label,
       CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(CASE WHEN COUNT(tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(tip_amount)) // (200 * COUNT(tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip
FROM loaded_trips GROUP BY payment_type
