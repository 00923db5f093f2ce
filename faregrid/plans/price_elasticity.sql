, hours AS (
    SELECT coalesce(z.borough, '') AS pickup_borough, count(*) AS demand,
           quantile_cont(f.fare_amount / f.trip_distance, 0.5) AS price
    FROM fact f LEFT JOIN zones z ON z.location_id = f.pickup_location_id
    WHERE f.trip_distance >= 0.1 AND f.trip_distance < 100 AND f.fare_amount > 0
    GROUP BY 1, f.pickup_date, hour(f.pickup_datetime)
)
SELECT pickup_borough, count(*) AS observations,
       CASE WHEN min(price) < max(price) THEN regr_slope(ln(demand), ln(price)) END AS elasticity,
       CASE WHEN min(price) < max(price) AND min(demand) < max(demand)
            THEN power(corr(ln(demand), ln(price)), 2) END AS r_squared
FROM hours
GROUP BY pickup_borough
