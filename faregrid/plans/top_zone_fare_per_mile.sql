SELECT f.taxi_type, coalesce(z.zone, '') AS pickup_zone,
       quantile_cont(f.fare_amount / f.trip_distance, 0.5) AS median_revenue_per_mile, count(*) AS trips_count
FROM fact f LEFT JOIN zones z ON z.location_id = f.pickup_location_id
WHERE f.trip_distance >= 0.1
GROUP BY 1, 2
ORDER BY median_revenue_per_mile DESC, taxi_type, pickup_zone
LIMIT 20
