-- Monthly files 2024-01 to 2024-06, each cleaned against its own month.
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
)

    SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
           CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(10,2)) AS trip_distance,
           pickup_location_id, dropoff_location_id, payment_type,
           CAST(LEAST(CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(10,2)), 500) AS DECIMAL(10,2)) AS fare_amount,
           CAST(CAST(COALESCE(extra, 0) AS VARCHAR) AS DECIMAL(10,2)) AS extra,
           CAST(CAST(COALESCE(mta_tax, 0) AS VARCHAR) AS DECIMAL(10,2)) AS mta_tax,
           CAST(GREATEST(LEAST(CAST(CAST(COALESCE(tip_amount, 0) AS VARCHAR) AS DECIMAL(10,2)), 200), 0) AS DECIMAL(10,2)) AS tip_amount,
           CAST(CAST(COALESCE(tolls_amount, 0) AS VARCHAR) AS DECIMAL(10,2)) AS tolls_amount,
           CAST(CAST(COALESCE(congestion_surcharge, 0) AS VARCHAR) AS DECIMAL(10,2)) AS congestion_surcharge,
           CAST(CAST(COALESCE(airport_fee, 0) AS VARCHAR) AS DECIMAL(10,2)) AS airport_fee,
           CAST(LEAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)), 500) AS DECIMAL(10,2)) AS total_amount,
           trip_duration_minutes,
           CAST(CAST(fare_amount / NULLIF(trip_duration_minutes, 0) AS VARCHAR) AS DECIMAL(10,4)) AS revenue_per_minute,
           file_month
FROM n
WHERE file_month BETWEEN '2024-01' AND '2024-06' AND total_amount > 0 AND fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0 AND strftime(pickup_datetime, '%Y-%m') = file_month AND trip_duration_minutes BETWEEN 1 AND 300
