-- Each seeded payment name's share of all trips.
WITH c AS (SELECT COALESCE(s.payment_type_name, 'Unmatched') AS payment_type_name, COUNT(*) AS trips FROM loaded_trips t LEFT JOIN (SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_types UNION ALL SELECT CAST(s.payment_type_id AS INTEGER), s.payment_type_name FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) AS s(payment_type_id, payment_type_name) WHERE s.payment_type_id NOT IN (SELECT payment_type_id FROM payment_types)) s ON t.payment_type = s.payment_type_id GROUP BY 1)
SELECT payment_type_name, CAST(trips AS BIGINT) AS trips, CAST(CASE WHEN (SELECT SUM(trips) FROM c) > 0 THEN CAST(((2 * CAST(trips AS HUGEINT) * 100 * 100 + (SELECT SUM(trips) FROM c)) // (2 * (SELECT SUM(trips) FROM c))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS share_pct FROM c
