-- The payment lookup completed with the standard codes it lacks.
SELECT * FROM (SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_types UNION ALL SELECT CAST(s.payment_type_id AS INTEGER), s.payment_type_name FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) AS s(payment_type_id, payment_type_name) WHERE s.payment_type_id NOT IN (SELECT payment_type_id FROM payment_types))
