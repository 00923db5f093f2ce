, agg AS (
    SELECT taxi_type, pickup_location_id, count(*) AS trips_count, sum(total_amount) AS total_revenue
    FROM fact GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY trips_count DESC, pickup_location_id) AS INTEGER) AS rank
    FROM agg
)
SELECT r.taxi_type, r.rank, r.pickup_location_id, coalesce(z.zone, '') AS pickup_zone, r.trips_count, r.total_revenue
FROM ranked r LEFT JOIN zones z ON z.location_id = r.pickup_location_id
WHERE r.rank <= 10 ORDER BY 1, 2
