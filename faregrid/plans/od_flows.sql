SELECT coalesce(pz.borough, '') AS pickup_borough, coalesce(dz.borough, '') AS dropoff_borough,
       count(*) AS trips_count, sum(f.total_amount) AS total_revenue, avg(f.trip_distance) AS avg_distance_miles
FROM fact f
LEFT JOIN zones pz ON pz.location_id = f.pickup_location_id
LEFT JOIN zones dz ON dz.location_id = f.dropoff_location_id
GROUP BY 1, 2
