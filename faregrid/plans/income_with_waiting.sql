, free AS (
    SELECT taxi_type, dropoff_location_id AS id, epoch(dropoff_datetime)::BIGINT AS t
    FROM timed WHERE dropoff_location_id NOT IN (0, 264, 265)
), cabs AS (
    SELECT *, row_number() OVER (PARTITION BY taxi_type, id ORDER BY t) AS i FROM free
), events AS (
    SELECT taxi_type, id, t, 1 AS d, 0 AS p, NULL AS amount, NULL AS secs FROM free
    UNION ALL
    SELECT taxi_type, pickup_location_id, epoch(pickup_datetime)::BIGINT, 0, 1, total_amount, secs
    FROM timed WHERE pickup_location_id NOT IN (0, 264, 265)
), counted AS (  -- cabs that have come, and those that have left unhired at the latest, up to each event
    SELECT *, sum(d) OVER (PARTITION BY taxi_type, id ORDER BY t RANGE UNBOUNDED PRECEDING) AS come,
           coalesce(sum(d) OVER (PARTITION BY taxi_type, id ORDER BY t
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 3601 PRECEDING), 0) AS gone
    FROM events
), pickups AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY taxi_type, id ORDER BY t, amount, secs) AS j FROM counted WHERE p = 1
), served AS (  -- the number of the last cab that is no longer free after each pickup
    WITH RECURSIVE steps AS (
        SELECT taxi_type, id, CAST(0 AS BIGINT) AS j, CAST(0 AS BIGINT) AS last, false AS met FROM pickups WHERE j = 1
        UNION ALL
        SELECT p.taxi_type, p.id, p.j, CAST(least(greatest(s.last, p.gone) + 1, p.come) AS BIGINT),
               greatest(s.last, p.gone) < p.come
        FROM steps s JOIN pickups p ON p.taxi_type = s.taxi_type AND p.id = s.id AND p.j = s.j + 1
    )
    SELECT * FROM steps WHERE j > 0
), trips AS (
    SELECT p.taxi_type, p.id, CAST(p.t % 86400 // 3600 AS INTEGER) AS h, p.amount, p.secs, p.t - c.t AS wait
    FROM pickups p
    JOIN served s USING (taxi_type, id, j)
    LEFT JOIN cabs c ON s.met AND c.taxi_type = p.taxi_type AND c.id = p.id AND c.i = s.last
)
SELECT taxi_type, id AS pickup_location_id, h AS pickup_hour, count(*) AS trips_count, count(wait) AS met_trips,
       avg(wait) / 60 AS mean_wait_minutes, avg(amount) / (avg(secs) + avg(wait)) * 3600 AS revenue_per_hour
FROM trips
GROUP BY 1, 2, 3
