SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, taxi_type, vendor_id,
       count(*) AS trips_count, sum(total_amount) AS total_revenue
FROM fact GROUP BY 1, 2, 3
