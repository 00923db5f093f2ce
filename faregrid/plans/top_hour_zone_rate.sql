SELECT CAST(hour(t.pickup_datetime) AS INTEGER) AS pickup_hour, coalesce(z.zone, '') AS pickup_zone,
       quantile_cont(t.rate, 0.5) AS median_revenue_per_hour, count(*) AS trips_count
FROM timed t LEFT JOIN zones z ON z.location_id = t.pickup_location_id
GROUP BY 1, 2
ORDER BY median_revenue_per_hour DESC, pickup_hour, pickup_zone
LIMIT 50
