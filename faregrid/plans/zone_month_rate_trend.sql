SELECT coalesce(z.zone, '') AS pickup_zone, CAST(date_trunc('month', t.pickup_date) AS DATE) AS month,
       quantile_cont(t.rate, 0.5) AS median_revenue_per_hour, count(*) AS trips_count
FROM timed t LEFT JOIN zones z ON z.location_id = t.pickup_location_id
GROUP BY 1, 2
