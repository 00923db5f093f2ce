SELECT taxi_type, passenger_count, count(*) AS trips_count, avg(total_amount) AS avg_total_amount
FROM fact GROUP BY 1, 2
