-- Trip counts per pickup hour (rows) and weekday (columns).
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       CAST(COUNT(*) FILTER (WHERE dayofweek(pickup_datetime) = 0) AS BIGINT) AS Sunday,
       CAST(COUNT(*) FILTER (WHERE dayofweek(pickup_datetime) = 1) AS BIGINT) AS Monday,
       CAST(COUNT(*) FILTER (WHERE dayofweek(pickup_datetime) = 2) AS BIGINT) AS Tuesday,
       CAST(COUNT(*) FILTER (WHERE dayofweek(pickup_datetime) = 3) AS BIGINT) AS Wednesday,
       CAST(COUNT(*) FILTER (WHERE dayofweek(pickup_datetime) = 4) AS BIGINT) AS Thursday,
       CAST(COUNT(*) FILTER (WHERE dayofweek(pickup_datetime) = 5) AS BIGINT) AS Friday,
       CAST(COUNT(*) FILTER (WHERE dayofweek(pickup_datetime) = 6) AS BIGINT) AS Saturday
FROM loaded_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
