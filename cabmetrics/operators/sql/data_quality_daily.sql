-- Defect counts per pickup date of raw records, latest 90 dates.
WITH u AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS d, PULocationID AS zone_id,
           CAST(CAST(CASE WHEN lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE fare_amount END AS VARCHAR) AS DECIMAL(10,2)) AS fare,
           CAST(CAST(CASE WHEN lower(CAST(tip_amount AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE tip_amount END AS VARCHAR) AS DECIMAL(10,2)) AS tip,
           (epoch(date_trunc('minute', tpep_dropoff_datetime)) - epoch(date_trunc('minute', tpep_pickup_datetime))) // 60 AS duration
    FROM raw_trips
)
SELECT d AS check_date, CAST(COUNT(*) AS BIGINT) AS total_records, CAST(COUNT(DISTINCT zone_id) AS BIGINT) AS unique_zones,
       CAST(COUNT(*) FILTER (WHERE fare < 0) AS BIGINT) AS invalid_fares,
       CAST(COUNT(*) FILTER (WHERE tip < 0) AS BIGINT) AS invalid_tips,
       CAST(COUNT(*) FILTER (WHERE duration <= 0) AS BIGINT) AS invalid_duration,
       CAST(COUNT(*) FILTER (WHERE zone_id IS NULL) AS BIGINT) AS null_pickup_zones
FROM u WHERE d IS NOT NULL GROUP BY d ORDER BY d DESC LIMIT 90
