SELECT f.*, coalesce(pz.zone, '') AS pickup_zone, coalesce(pz.borough, '') AS pickup_borough,
       coalesce(dz.zone, '') AS dropoff_zone, coalesce(dz.borough, '') AS dropoff_borough
FROM fact f
LEFT JOIN zones pz ON pz.location_id = f.pickup_location_id
LEFT JOIN zones dz ON dz.location_id = f.dropoff_location_id
