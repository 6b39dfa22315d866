-- Per monthly file and raw column: records and missing values.
WITH c AS (
SELECT file_month, 'VendorID' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE VendorID IS NULL) AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'tpep_pickup_datetime' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'tpep_dropoff_datetime' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'passenger_count' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE passenger_count IS NULL OR lower(CAST(passenger_count AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'trip_distance' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE trip_distance IS NULL OR lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'RatecodeID' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE RatecodeID IS NULL OR lower(CAST(RatecodeID AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'store_and_fwd_flag' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'PULocationID' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE PULocationID IS NULL) AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'DOLocationID' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE DOLocationID IS NULL) AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'payment_type' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE payment_type IS NULL) AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'fare_amount' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE fare_amount IS NULL OR lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'extra' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE extra IS NULL OR lower(CAST(extra AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'mta_tax' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE mta_tax IS NULL OR lower(CAST(mta_tax AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'tip_amount' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE tip_amount IS NULL OR lower(CAST(tip_amount AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'tolls_amount' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE tolls_amount IS NULL OR lower(CAST(tolls_amount AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'improvement_surcharge' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE improvement_surcharge IS NULL OR lower(CAST(improvement_surcharge AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'total_amount' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE total_amount IS NULL OR lower(CAST(total_amount AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'congestion_surcharge' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE congestion_surcharge IS NULL OR lower(CAST(congestion_surcharge AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
UNION ALL SELECT file_month, 'airport_fee' AS column_name, COUNT(*) AS records, COUNT(*) FILTER (WHERE airport_fee IS NULL OR lower(CAST(airport_fee AS VARCHAR)) LIKE '%nan%') AS missing FROM raw_trips GROUP BY file_month
)
SELECT file_month, column_name, CAST(records AS BIGINT) AS records, CAST(missing AS BIGINT) AS missing,
       CAST(CASE WHEN records > 0 THEN CAST(((2 * CAST(missing AS HUGEINT) * 100 * 10000 + records) // (2 * records)) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(10,4)) AS missing_pct
FROM c
