SELECT pickup_date, taxi_type, count(*) AS total_rows,
       count(*) FILTER (WHERE dropoff_datetime <= pickup_datetime) AS invalid_duration,
       count(*) FILTER (WHERE total_amount < 0 OR fare_amount < 0) AS negative_amounts,
       count(*) FILTER (WHERE trip_distance < 0) AS negative_distance,
       count(*) FILTER (WHERE pickup_location_id = 0) AS missing_pickup_zone,
       count(*) FILTER (WHERE dropoff_location_id = 0) AS missing_dropoff_zone,
       count(*) FILTER (WHERE trip_distance > 100) AS extreme_distance,
       count(*) FILTER (WHERE total_amount > 500) AS extreme_amount
FROM fact GROUP BY 1, 2
