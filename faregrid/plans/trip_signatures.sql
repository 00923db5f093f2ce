SELECT DISTINCT taxi_type, CAST(year(pickup_datetime) * 100 + month(pickup_datetime) AS INTEGER) AS trip_month,
       pickup_location_id, dropoff_location_id, payment_type, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour
FROM fact WHERE payment_type NOT IN ('Unknown', 'Cash')
