-- Top 10 pickup zones by revenue over all trips.
SELECT a.location_id, z.zone, z.borough, a.trips, a.total_revenue
FROM (SELECT pickup_location_id AS location_id, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue
      FROM loaded_trips WHERE pickup_location_id IS NOT NULL  GROUP BY 1) a
LEFT JOIN taxi_zones z ON a.location_id = z.location_id
ORDER BY a.total_revenue DESC NULLS LAST, a.location_id ASC LIMIT 10
