SELECT payment_type, count(*) AS trips_count, quantile_cont(tip_amount / fare_amount, 0.5) AS median_tip_ratio,
       sum(tip_amount) AS total_tips, sum(fare_amount) AS total_fare
FROM fact WHERE fare_amount >= 2.5
GROUP BY 1 ORDER BY median_tip_ratio DESC, payment_type
