, ends AS (
    SELECT pickup_location_id AS location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour, 1 AS p, 0 AS d FROM fact
    UNION ALL
    SELECT dropoff_location_id, CAST(hour(dropoff_datetime) AS INTEGER), 0, 1 FROM fact
),
per_zone AS (SELECT location_id, hour, sum(p) AS pickups, sum(d) AS dropoffs FROM ends GROUP BY 1, 2)
SELECT g.location_id, coalesce(z.zone, '') AS zone, g.hour, CAST(g.pickups AS BIGINT) AS pickups,
       CAST(g.dropoffs AS BIGINT) AS dropoffs, CAST(g.dropoffs - g.pickups AS BIGINT) AS net_arrivals
FROM per_zone g LEFT JOIN zones z ON z.location_id = g.location_id
