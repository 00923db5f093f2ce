, agg AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trips_count, sum(total_amount) AS total_revenue
    FROM fact GROUP BY 1, 2
    ORDER BY trips_count DESC, pickup_location_id, dropoff_location_id
    LIMIT 20
)
SELECT a.pickup_location_id, a.dropoff_location_id, coalesce(pz.zone, '') AS pickup_zone,
       coalesce(dz.zone, '') AS dropoff_zone, a.trips_count, a.total_revenue
FROM agg a
LEFT JOIN zones pz ON pz.location_id = a.pickup_location_id
LEFT JOIN zones dz ON dz.location_id = a.dropoff_location_id
ORDER BY a.trips_count DESC, a.pickup_location_id, a.dropoff_location_id
