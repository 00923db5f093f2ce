, flows AS (
    SELECT pickup_location_id AS id, dropoff_location_id AS next_id, count(*) AS n,
           sum(total_amount) AS revenue, sum(secs) / 3600.0 AS hours
    FROM timed GROUP BY 1, 2
), moves AS (  -- a driver who cannot go on stays where they are, earning nothing
    SELECT * FROM flows
    UNION ALL
    SELECT DISTINCT next_id, next_id, 1, 0.0, 0.0 FROM flows WHERE next_id NOT IN (SELECT id FROM flows)
), expected AS (
    WITH RECURSIVE steps AS (
        SELECT DISTINCT 0 AS k, id, CAST(0 AS DOUBLE) AS revenue, CAST(0 AS DOUBLE) AS hours FROM moves
        UNION ALL
        SELECT s.k + 1, m.id, sum(m.revenue + m.n * s.revenue) / sum(m.n), sum(m.hours + m.n * s.hours) / sum(m.n)
        FROM steps s JOIN moves m ON m.next_id = s.id
        WHERE s.k < 10
        GROUP BY s.k + 1, m.id
    )
    SELECT * FROM steps WHERE k = 10
)
SELECT e.id AS pickup_location_id, coalesce(z.zone, '') AS pickup_zone, f.trips_count,
       e.revenue AS expected_revenue, e.hours AS expected_hours, e.revenue / e.hours AS revenue_per_hour
FROM expected e
JOIN (SELECT id, CAST(sum(n) AS BIGINT) AS trips_count FROM flows GROUP BY id) f ON f.id = e.id
LEFT JOIN zones z ON z.location_id = e.id
