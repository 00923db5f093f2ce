, sig AS (
    SELECT DISTINCT taxi_type, year(pickup_datetime) * 100 + month(pickup_datetime) AS trip_month,
           pickup_location_id, dropoff_location_id, payment_type, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour
    FROM fact WHERE payment_type NOT IN ('Unknown', 'Cash')
)
(SELECT pickup_location_id, dropoff_location_id, payment_type, pickup_hour FROM sig WHERE taxi_type = 'yellow' AND trip_month = 202401
 INTERSECT
 SELECT pickup_location_id, dropoff_location_id, payment_type, pickup_hour FROM sig WHERE taxi_type = 'green' AND trip_month = 202407)
EXCEPT
SELECT pickup_location_id, dropoff_location_id, payment_type, pickup_hour FROM sig WHERE taxi_type = 'yellow' AND trip_month = 202407
