-- Trips per date and seeded payment name, 30 days up to 2024-02-25 12:00.
SELECT CAST(t.pickup_datetime AS DATE) AS trip_date, COALESCE(s.payment_type_name, 'Unmatched') AS payment_type_name, CAST(COUNT(*) AS BIGINT) AS trips
FROM loaded_trips t LEFT JOIN (SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_types UNION ALL SELECT CAST(s.payment_type_id AS INTEGER), s.payment_type_name FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) AS s(payment_type_id, payment_type_name) WHERE s.payment_type_id NOT IN (SELECT payment_type_id FROM payment_types)) s ON t.payment_type = s.payment_type_id
WHERE t.pickup_datetime >= TIMESTAMP '2024-01-26 00:00:00' AND t.pickup_datetime <= TIMESTAMP '2024-02-25 12:00:00'
GROUP BY 1, 2
