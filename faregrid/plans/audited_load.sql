, days AS (
    SELECT pickup_date, count(*) AS total_rows,
           list_filter([
               CASE WHEN count(*) FILTER (dropoff_datetime <= pickup_datetime) / count(*) > 0.01 THEN 'invalid_duration' END,
               CASE WHEN count(*) FILTER (total_amount < 0 OR fare_amount < 0) / count(*) > 0.01 THEN 'negative_amounts' END,
               CASE WHEN count(*) FILTER (trip_distance < 0) / count(*) > 0.01 THEN 'negative_distance' END,
               CASE WHEN count(*) FILTER (pickup_location_id = 0) / count(*) > 0.01 THEN 'missing_pickup_zone' END,
               CASE WHEN count(*) FILTER (dropoff_location_id = 0) / count(*) > 0.01 THEN 'missing_dropoff_zone' END,
               CASE WHEN count(*) FILTER (trip_distance > 100) / count(*) > 0.01 THEN 'extreme_distance' END,
               CASE WHEN count(*) FILTER (total_amount > 500) / count(*) > 0.01 THEN 'extreme_amount' END
           ], lambda name: name IS NOT NULL) AS failed_checks
    FROM fact
    GROUP BY pickup_date
)
SELECT pickup_date, total_rows, failed_checks, len(failed_checks) = 0 AS published
FROM days
