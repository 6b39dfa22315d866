-- Monthly share per seeded payment name and its change from the previous month.
WITH c AS (
    SELECT strftime(t.pickup_datetime, '%Y-%m') AS year_month, COALESCE(s.payment_type_name, 'Unmatched') AS payment_type_name, COUNT(*) AS trips,
           year(t.pickup_datetime) * 12 + month(t.pickup_datetime) - 1 AS m
    FROM loaded_trips t LEFT JOIN (SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_types UNION ALL SELECT CAST(s.payment_type_id AS INTEGER), s.payment_type_name FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) AS s(payment_type_id, payment_type_name) WHERE s.payment_type_id NOT IN (SELECT payment_type_id FROM payment_types)) s ON t.payment_type = s.payment_type_id WHERE t.pickup_datetime IS NOT NULL GROUP BY 1, 2, 4
), s AS (
    SELECT *, CAST(trips AS HUGEINT) * 100 * CAST('100000000000000000000' AS HUGEINT) // SUM(trips) OVER (PARTITION BY m) AS share_e20 FROM c
)
SELECT a.year_month, a.payment_type_name, CAST(a.trips AS BIGINT) AS trips,
       CAST(CAST((2 * a.share_e20 * 100 + CAST('100000000000000000000' AS HUGEINT)) // (2 * CAST('100000000000000000000' AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS share_pct,
       CAST(CASE WHEN b.share_e20 IS NOT NULL THEN
            CAST(SIGN(a.share_e20 - b.share_e20) * ((2 * ABS(a.share_e20 - b.share_e20) * 100 + CAST('100000000000000000000' AS HUGEINT)) // (2 * CAST('100000000000000000000' AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS share_change
FROM s a LEFT JOIN s b ON b.payment_type_name = a.payment_type_name AND b.m = a.m - 1
