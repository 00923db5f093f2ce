SELECT taxi_type, CASE WHEN isodow(pickup_datetime) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       quantile_cont(rate, 0.5) AS median_revenue_per_hour, count(*) AS trips_count
FROM timed GROUP BY 1, 2
