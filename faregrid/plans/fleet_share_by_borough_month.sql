SELECT CAST(date_trunc('month', f.pickup_date) AS DATE) AS month, coalesce(z.borough, '') AS pickup_borough,
       count(*) FILTER (WHERE f.taxi_type = 'yellow') AS yellow_trips,
       count(*) FILTER (WHERE f.taxi_type = 'green') AS green_trips,
       CAST(count(*) FILTER (WHERE f.taxi_type = 'green') AS DOUBLE) / count(*) AS green_share
FROM fact f LEFT JOIN zones z ON z.location_id = f.pickup_location_id
GROUP BY 1, 2
