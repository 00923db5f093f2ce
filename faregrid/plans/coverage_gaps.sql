, missing AS (
    SELECT f.taxi_type, d.day::DATE AS day
    FROM (VALUES ('yellow'), ('green')) f(taxi_type),
         (SELECT unnest(generate_series(DATE '2024-01-01', (SELECT max(pickup_date) FROM fact), INTERVAL 1 DAY)) AS day) d
    WHERE NOT EXISTS (SELECT 1 FROM fact t WHERE t.taxi_type = f.taxi_type AND t.pickup_date = d.day::DATE)
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY day) AS INTEGER) AS run FROM missing
)
SELECT taxi_type, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days
FROM runs
GROUP BY taxi_type, run
