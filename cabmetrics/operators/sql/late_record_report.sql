-- Per monthly file, pickups before, inside and after the file's month.
SELECT file_month,
       CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') = file_month) AS BIGINT) AS in_month,
       CAST(COUNT(*) FILTER (WHERE tpep_pickup_datetime < CAST(file_month || '-01' AS TIMESTAMP)) AS BIGINT) AS before_month,
       CAST(COUNT(*) FILTER (WHERE tpep_pickup_datetime >= CAST(file_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH) AS BIGINT) AS after_month,
       CAST(COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS null_pickup,
       MIN(tpep_pickup_datetime) AS earliest_pickup,
       MAX(tpep_pickup_datetime) AS latest_pickup
FROM raw_trips
GROUP BY file_month
