SELECT coalesce(z.zone, '') AS pickup_zone, count(*) AS trips_count,
       quantile_cont(f.tip_amount / f.fare_amount, 0.5) AS median_tip_ratio,
       sum(f.tip_amount) AS total_tips, sum(f.fare_amount) AS total_fare
FROM fact f LEFT JOIN zones z ON z.location_id = f.pickup_location_id
WHERE f.payment_type = 'Credit card' AND f.fare_amount >= 2.5
GROUP BY 1
