-- Trips picked up 2024-01-10 to 2024-01-20, paid by code 1 or 2, in two boroughs.
SELECT t.* FROM loaded_trips t
WHERE CAST(t.pickup_datetime AS DATE) BETWEEN DATE '2024-01-10' AND DATE '2024-01-20'
  AND t.payment_type IN (1, 2)
  AND t.pickup_location_id IN (SELECT location_id FROM taxi_zones WHERE borough IN ('Harborview', 'Eastmarsh'))
