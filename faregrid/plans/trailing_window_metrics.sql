, daily AS (
    SELECT taxi_type, pickup_date, count(*) AS n, sum(total_amount) AS rev FROM fact GROUP BY 1, 2
)
SELECT a.taxi_type, a.pickup_date, CAST(sum(b.n) AS BIGINT) AS trips_count, sum(b.rev) AS total_revenue,
       sum(b.rev) / sum(b.n) AS avg_trip_amount
FROM daily a JOIN daily b
  ON b.taxi_type = a.taxi_type AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY 1, 2
