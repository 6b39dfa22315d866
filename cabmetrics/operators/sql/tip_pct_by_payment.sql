-- Tip percentage per seeded payment name.
SELECT COALESCE(s.payment_type_name, 'Unmatched') AS payment_type_name, CAST(CASE WHEN COUNT(t.tip_amount) > 0 AND COUNT(t.fare_amount) > 0 AND SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) <> 0 THEN CAST(SIGN((CAST(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount) * 10000)) * SIGN((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.tip_amount))) * ((2 * ABS((CAST(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount) * 10000)) + ABS((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.tip_amount)))) // (2 * ABS((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.tip_amount))))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS tip_percentage
FROM loaded_trips t LEFT JOIN (SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_types UNION ALL SELECT CAST(s.payment_type_id AS INTEGER), s.payment_type_name FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) AS s(payment_type_id, payment_type_name) WHERE s.payment_type_id NOT IN (SELECT payment_type_id FROM payment_types)) s ON t.payment_type = s.payment_type_id GROUP BY 1
