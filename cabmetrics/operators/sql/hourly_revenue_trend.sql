-- Revenue per pickup date and hour.
SELECT CAST(pickup_datetime AS DATE) AS trip_date, CAST(hour(pickup_datetime) AS INTEGER) AS trip_hour, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM loaded_trips GROUP BY 1, 2 ORDER BY 1, 2
