SELECT coalesce(z.borough, '') AS pickup_borough, CAST(hour(f.pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS pickup_count, quantile_cont(f.fare_amount / f.trip_distance, 0.5) AS median_price_per_mile
FROM fact f LEFT JOIN zones z ON z.location_id = f.pickup_location_id
WHERE f.trip_distance >= 0.1 AND f.trip_distance < 100 AND f.fare_amount > 0
GROUP BY 1, 2 ORDER BY 1, 2
