, landed AS (
    SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date, date_trunc('month', pickup_datetime)::DATE AS trip_month,
           CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0 ELSE total_amount END AS revenue
    FROM landed_trips
), judged AS (
    SELECT l.*, coalesce(l.pickup_date <= (
        SELECT max(e.pickup_date) FROM landed e WHERE e.landed_at < l.landed_at AND e.pickup_date >= DATE '2024-01-01'
    ), false) AS lost
    FROM landed l WHERE l.pickup_date >= DATE '2024-01-01'
)
SELECT trip_month, taxi_type, count(*) AS landed_trips, count(*) FILTER (NOT lost) AS loaded_trips,
       count(*) FILTER (lost) AS lost_trips, coalesce(sum(revenue) FILTER (lost), 0) AS lost_revenue
FROM judged
GROUP BY trip_month, taxi_type
