SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, taxi_type, count(*) AS trips_count,
       sum(airport_fee) AS total_airport_fees, sum(total_amount) AS total_revenue,
       avg(trip_distance) AS avg_distance_miles
FROM fact WHERE airport_fee > 0 GROUP BY 1, 2
