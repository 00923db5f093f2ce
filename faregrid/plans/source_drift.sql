, long AS (
    FROM (
        SELECT taxi_type, year(pickup_datetime) * 100 + month(pickup_datetime) AS month,
               CAST(COLUMNS(* EXCLUDE (taxi_type, pickup_datetime, dropoff_datetime)) AS DOUBLE)
        FROM raw
    ) UNPIVOT INCLUDE NULLS (entry FOR column_name IN (COLUMNS(* EXCLUDE (taxi_type, month))))
),
cells AS (
    SELECT taxi_type, column_name, CAST(month AS INT) AS month, CASE WHEN NOT isnan(entry) THEN entry END AS v
    FROM long
),
shares AS (
    SELECT taxi_type, column_name, month, count(v) AS known, 1 - count(v) / count(*) AS missing
    FROM cells
    GROUP BY ALL
),
pairs AS (
    SELECT a.taxi_type, a.column_name, a.month, b.month AS earlier_month, a.missing AS missing_share,
           b.missing AS earlier_missing_share, a.known, b.known AS earlier_known
    FROM shares a JOIN shares b USING (taxi_type, column_name)
    WHERE (a.month, b.month) IN ((202404, 202401), (202407, 202404))
),
steps AS (
    SELECT p.taxi_type, p.column_name, p.month, c.v,
           sum(CASE WHEN c.month = p.month THEN 1 ELSE 0 END) AS later,
           sum(CASE WHEN c.month = p.earlier_month THEN 1 ELSE 0 END) AS earlier
    FROM pairs p JOIN cells c
      ON c.taxi_type = p.taxi_type AND c.column_name = p.column_name AND c.month IN (p.month, p.earlier_month)
    WHERE c.v IS NOT NULL AND p.known > 0 AND p.earlier_known > 0
    GROUP BY ALL
),
up_to AS (
    SELECT taxi_type, column_name, month,
           sum(later) OVER w / sum(later) OVER g - sum(earlier) OVER w / sum(earlier) OVER g AS difference
    FROM steps
    WINDOW w AS (PARTITION BY taxi_type, column_name, month ORDER BY v), g AS (PARTITION BY taxi_type, column_name, month)
),
distances AS (
    SELECT taxi_type, column_name, month, max(abs(difference)) AS distance
    FROM up_to
    GROUP BY ALL
)
SELECT taxi_type, column_name, month, earlier_month, missing_share, earlier_missing_share, distance
FROM pairs LEFT JOIN distances USING (taxi_type, column_name, month)
