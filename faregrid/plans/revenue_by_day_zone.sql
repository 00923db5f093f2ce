SELECT f.pickup_date AS trip_date, f.taxi_type, coalesce(z.zone, '') AS pickup_zone,
       count(*) AS trips_count, sum(f.total_amount) AS total_revenue,
       sum(f.fare_amount) AS total_fare, sum(f.tip_amount) AS total_tips
FROM fact f LEFT JOIN zones z ON z.location_id = f.pickup_location_id
GROUP BY 1, 2, 3
ORDER BY trip_date, total_revenue DESC, taxi_type, pickup_zone
