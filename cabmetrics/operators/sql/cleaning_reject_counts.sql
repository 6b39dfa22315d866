-- Per monthly file, rows kept and rows dropped by the first failing rule.
WITH n AS (
    SELECT CAST(VendorID AS INTEGER) AS vendor_id,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           CAST(ROUND(CASE WHEN lower(CAST(passenger_count AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE passenger_count END) AS INTEGER) AS passenger_count,
           CASE WHEN lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE trip_distance END AS trip_distance,
           CAST(PULocationID AS INTEGER) AS pickup_location_id,
           CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
           CAST(payment_type AS INTEGER) AS payment_type,
           CASE WHEN lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE fare_amount END AS fare_amount,
           CASE WHEN lower(CAST(extra AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE extra END AS extra,
           CASE WHEN lower(CAST(mta_tax AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE mta_tax END AS mta_tax,
           CASE WHEN lower(CAST(tip_amount AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE tip_amount END AS tip_amount,
           CASE WHEN lower(CAST(tolls_amount AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE tolls_amount END AS tolls_amount,
           CASE WHEN lower(CAST(congestion_surcharge AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
           CASE WHEN lower(CAST(airport_fee AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE airport_fee END AS airport_fee,
           CASE WHEN lower(CAST(total_amount AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE total_amount END AS total_amount,
           CAST((epoch(date_trunc('minute', tpep_dropoff_datetime)) - epoch(date_trunc('minute', tpep_pickup_datetime))) // 60 AS INTEGER) AS trip_duration_minutes,
           file_month
    FROM raw_trips
), r AS (
    SELECT file_month,
           CASE WHEN NOT COALESCE(total_amount > 0 AND fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0, FALSE) THEN 'not_positive'
                WHEN NOT COALESCE(strftime(pickup_datetime, '%Y-%m') = file_month, FALSE) THEN 'outside_month'
                WHEN NOT COALESCE(trip_duration_minutes BETWEEN 1 AND 300, FALSE) THEN 'bad_duration'
                ELSE 'kept' END AS rule
    FROM n
), f AS (SELECT DISTINCT file_month FROM raw_trips),
rules AS (SELECT * FROM (VALUES ('not_positive'), ('outside_month'), ('bad_duration'), ('kept')) AS t(rule))
SELECT f.file_month, rules.rule, CAST(COUNT(r.rule) AS BIGINT) AS rows
FROM f CROSS JOIN rules LEFT JOIN r ON r.file_month = f.file_month AND r.rule = rules.rule
GROUP BY f.file_month, rules.rule
