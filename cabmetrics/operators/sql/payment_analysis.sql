-- Rollup: per pickup date and seeded payment name.
SELECT CAST(t.pickup_datetime AS DATE) AS trip_date, COALESCE(s.payment_type_name, 'Unmatched') AS payment_type_name, CAST(COUNT(*) AS BIGINT) AS transaction_count,
       CAST(CASE WHEN COUNT(t.fare_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.fare_amount)) // (200 * COUNT(t.fare_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_fare, CAST(CASE WHEN COUNT(t.tip_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.tip_amount)) // (200 * COUNT(t.tip_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tip, CAST(CASE WHEN COUNT(t.tip_amount) > 0 AND COUNT(t.fare_amount) > 0 AND SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) <> 0 THEN CAST(SIGN((CAST(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount) * 10000)) * SIGN((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.tip_amount))) * ((2 * ABS((CAST(SUM(CAST(ROUND(t.tip_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.fare_amount) * 10000)) + ABS((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.tip_amount)))) // (2 * ABS((CAST(SUM(CAST(ROUND(t.fare_amount * 100) AS HUGEINT)) AS HUGEINT) * COUNT(t.tip_amount))))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS tip_percentage,
       CAST(SUM(t.total_amount) AS DECIMAL(15,2)) AS total_revenue, CAST(CASE WHEN COUNT(t.total_amount) > 0 THEN CAST(SIGN(SUM(CAST(ROUND(t.total_amount * 100) AS HUGEINT))) * ((2 * ABS(SUM(CAST(ROUND(t.total_amount * 100) AS HUGEINT))) * 100 + 100 * COUNT(t.total_amount)) // (200 * COUNT(t.total_amount))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_total_amount,
       CAST(MAX(t.tip_amount) AS DECIMAL(10,2)) AS max_tip, CAST(MIN(t.tip_amount) AS DECIMAL(10,2)) AS min_tip, TIMESTAMPTZ '2024-07-01 02:00:00+00' AS last_updated
FROM loaded_trips t LEFT JOIN (SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_types UNION ALL SELECT CAST(s.payment_type_id AS INTEGER), s.payment_type_name FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) AS s(payment_type_id, payment_type_name) WHERE s.payment_type_id NOT IN (SELECT payment_type_id FROM payment_types)) s ON t.payment_type = s.payment_type_id GROUP BY 1, 2
