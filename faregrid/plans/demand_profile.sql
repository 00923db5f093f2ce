SELECT coalesce(z.borough, '') AS pickup_borough, CAST(hour(f.pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trips_count, avg(f.trip_distance) AS avg_distance_miles,
       avg(CAST(date_diff('second', f.pickup_datetime, f.dropoff_datetime) AS DOUBLE) / 60.0) AS avg_duration_minutes
FROM fact f LEFT JOIN zones z ON z.location_id = f.pickup_location_id
WHERE f.dropoff_datetime > f.pickup_datetime AND f.trip_distance <= 100
GROUP BY 1, 2 ORDER BY 1, 2
