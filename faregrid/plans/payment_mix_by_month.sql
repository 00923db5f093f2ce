, agg AS (
    SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, taxi_type, payment_type,
           count(*) AS trips_count, sum(total_amount) AS total_revenue
    FROM fact GROUP BY 1, 2, 3
)
SELECT month, taxi_type, payment_type, trips_count,
       CAST(trips_count AS DOUBLE) / sum(trips_count) OVER (PARTITION BY month, taxi_type) AS trip_share,
       total_revenue
FROM agg
