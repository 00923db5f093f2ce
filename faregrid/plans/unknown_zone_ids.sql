, ids AS (
    SELECT pickup_location_id AS location_id, 1 AS p, 0 AS d FROM fact
    UNION ALL
    SELECT dropoff_location_id, 0, 1 FROM fact
),
per_id AS (SELECT location_id, sum(p) AS pickup_trips, sum(d) AS dropoff_trips FROM ids GROUP BY 1)
SELECT i.location_id, CAST(i.pickup_trips AS BIGINT) AS pickup_trips, CAST(i.dropoff_trips AS BIGINT) AS dropoff_trips,
       z.location_id IS NOT NULL AS in_lookup
FROM per_id i LEFT JOIN zones z ON z.location_id = i.location_id
WHERE z.location_id IS NULL OR z.zone = '' OR z.borough = ''
