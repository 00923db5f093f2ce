SELECT coalesce(z.zone, '') AS pickup_zone, quantile_cont(t.rate, 0.5) AS median_revenue_per_hour,
       count(*) AS trips_count
FROM timed t LEFT JOIN zones z ON z.location_id = t.pickup_location_id
GROUP BY 1 HAVING count(*) > 1000
ORDER BY median_revenue_per_hour DESC, pickup_zone
LIMIT 5
