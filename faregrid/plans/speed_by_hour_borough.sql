SELECT CAST(hour(t.pickup_datetime) AS INTEGER) AS pickup_hour, coalesce(z.borough, '') AS pickup_borough,
       quantile_cont(t.trip_distance / (CAST(t.secs AS DOUBLE) / 3600.0), 0.5) AS median_speed_mph,
       count(*) AS trips_count
FROM timed t LEFT JOIN zones z ON z.location_id = t.pickup_location_id
WHERE t.trip_distance > 0
GROUP BY 1, 2 ORDER BY 1, 2
