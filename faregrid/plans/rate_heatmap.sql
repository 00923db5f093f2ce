SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       quantile_cont(rate, 0.5) AS median_hourly_rate, count(*) AS total_trips
FROM timed GROUP BY 1, 2 ORDER BY 1, 2
