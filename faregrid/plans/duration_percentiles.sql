SELECT coalesce(z.borough, '') AS pickup_borough,
       quantile_cont(CAST(date_diff('second', f.pickup_datetime, f.dropoff_datetime) AS DOUBLE) / 60.0,
                     [0.5, 0.9, 0.99]) AS duration_minutes_p50_p90_p99
FROM fact f LEFT JOIN zones z ON z.location_id = f.pickup_location_id
WHERE f.dropoff_datetime > f.pickup_datetime
GROUP BY 1
