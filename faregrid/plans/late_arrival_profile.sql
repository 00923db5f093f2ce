, landed AS (
    SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date, date_trunc('month', pickup_datetime)::DATE AS trip_month,
           CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0 ELSE total_amount END AS revenue
    FROM landed_trips
)
SELECT file_name, taxi_type, count(*) AS total_records,
       count(*) FILTER (pickup_date < file_month) AS late_records,
       count(*) FILTER (pickup_date < file_month) / count(*) AS late_share,
       count(DISTINCT pickup_date) FILTER (pickup_date < file_month AND pickup_date >= DATE '2024-01-01') AS repair_days
FROM landed
GROUP BY file_name, taxi_type
