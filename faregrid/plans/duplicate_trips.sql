, yc AS (SELECT *, count(*) AS copies FROM yellow_trips GROUP BY ALL),
gc AS (SELECT *, count(*) AS copies FROM green_trips GROUP BY ALL)
SELECT 'yellow' AS taxi_type, CAST(sum(copies) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows, count(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM yc
UNION ALL
SELECT 'green', CAST(sum(copies) AS BIGINT), count(*), CAST(sum(copies) - count(*) AS BIGINT),
       count(*) FILTER (WHERE copies > 1)
FROM gc
