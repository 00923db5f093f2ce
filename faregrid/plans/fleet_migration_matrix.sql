, sig AS (
    SELECT DISTINCT taxi_type, year(pickup_datetime) * 100 + month(pickup_datetime) AS trip_month,
           pickup_location_id AS pu, dropoff_location_id AS dro, payment_type AS pay, hour(pickup_datetime) AS h
    FROM fact WHERE payment_type NOT IN ('Unknown', 'Cash')
),
months AS (SELECT * FROM (VALUES (202401), (202404), (202407)) t(m)),
pairs AS (SELECT a.m AS early_month, b.m AS late_month FROM months a JOIN months b ON a.m < b.m),
e AS (SELECT p.early_month, p.late_month, s.pu, s.dro, s.pay, s.h FROM pairs p JOIN sig s
      ON s.taxi_type = 'yellow' AND s.trip_month = p.early_month),
flags AS (
    SELECT e.early_month, e.late_month,
           EXISTS (SELECT 1 FROM sig g WHERE g.taxi_type = 'green' AND g.trip_month = e.late_month
                   AND g.pu = e.pu AND g.dro = e.dro AND g.pay = e.pay AND g.h = e.h) AS in_g,
           EXISTS (SELECT 1 FROM sig y WHERE y.taxi_type = 'yellow' AND y.trip_month = e.late_month
                   AND y.pu = e.pu AND y.dro = e.dro AND y.pay = e.pay AND y.h = e.h) AS in_y
    FROM e
)
SELECT CAST(p.early_month AS INTEGER) AS early_month, CAST(p.late_month AS INTEGER) AS late_month,
       count(f.early_month) AS src_signatures,
       count(*) FILTER (WHERE f.in_g) AS seen_in_dst,
       count(*) FILTER (WHERE f.in_y) AS seen_in_src,
       count(*) FILTER (WHERE f.in_g AND NOT f.in_y) AS likely_migrated
FROM pairs p LEFT JOIN flags f ON f.early_month = p.early_month AND f.late_month = p.late_month
GROUP BY 1, 2 ORDER BY 1, 2
