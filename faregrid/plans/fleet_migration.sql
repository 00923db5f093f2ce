, sig AS (
    SELECT DISTINCT taxi_type, year(pickup_datetime) * 100 + month(pickup_datetime) AS trip_month,
           pickup_location_id AS pu, dropoff_location_id AS dro, payment_type AS pay, hour(pickup_datetime) AS h
    FROM fact WHERE payment_type NOT IN ('Unknown', 'Cash')
),
e AS (SELECT pu, dro, pay, h FROM sig WHERE taxi_type = 'yellow' AND trip_month = 202401),
g AS (SELECT pu, dro, pay, h FROM sig WHERE taxi_type = 'green' AND trip_month = 202407),
y AS (SELECT pu, dro, pay, h FROM sig WHERE taxi_type = 'yellow' AND trip_month = 202407)
SELECT (SELECT count(*) FROM e) AS yellow_signatures_january,
       (SELECT count(*) FROM (SELECT * FROM e INTERSECT SELECT * FROM g)) AS also_seen_in_green_july,
       (SELECT count(*) FROM (SELECT * FROM e INTERSECT SELECT * FROM y)) AS also_seen_in_yellow_july,
       (SELECT count(*) FROM ((SELECT * FROM e INTERSECT SELECT * FROM g) EXCEPT SELECT * FROM y)) AS likely_migrated_to_green
