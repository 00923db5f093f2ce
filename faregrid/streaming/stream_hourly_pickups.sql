SELECT date_trunc('hour', f.pickup_datetime) AS hour_start, coalesce(z.borough, '') AS pickup_borough,
       count(*) AS pickups
FROM fact f LEFT JOIN zones z ON z.location_id = f.pickup_location_id
GROUP BY 1, 2 ORDER BY 1, 2
