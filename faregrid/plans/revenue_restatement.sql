, landed AS (
    SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date, date_trunc('month', pickup_datetime)::DATE AS trip_month,
           CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0 ELSE total_amount END AS revenue
    FROM landed_trips
)
SELECT a.trip_month, a.taxi_type, a.landed_at, a.trips_added, a.revenue_added,
       count(*) AS trips_to_date, sum(b.revenue) AS revenue_to_date
FROM (
    SELECT trip_month, taxi_type, landed_at, count(*) AS trips_added, sum(revenue) AS revenue_added
    FROM landed WHERE pickup_date >= DATE '2024-01-01' GROUP BY ALL
) a
JOIN landed b ON b.trip_month = a.trip_month AND b.taxi_type = a.taxi_type AND b.landed_at <= a.landed_at
GROUP BY ALL
