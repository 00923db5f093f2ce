, counts AS (
    SELECT taxi_type, count(*) AS total_rows,
           count(*) FILTER (WHERE dropoff_datetime <= pickup_datetime) AS invalid_duration,
           count(*) FILTER (WHERE total_amount < 0 OR fare_amount < 0) AS negative_amounts,
           count(*) FILTER (WHERE trip_distance < 0) AS negative_distance,
           count(*) FILTER (WHERE pickup_location_id = 0) AS missing_pickup_zone,
           count(*) FILTER (WHERE dropoff_location_id = 0) AS missing_dropoff_zone,
           count(*) FILTER (WHERE trip_distance > 100) AS extreme_distance,
           count(*) FILTER (WHERE total_amount > 500) AS extreme_amount
    FROM fact GROUP BY 1
),
long AS (
    UNPIVOT counts ON invalid_duration, negative_amounts, negative_distance, missing_pickup_zone,
                      missing_dropoff_zone, extreme_distance, extreme_amount
    INTO NAME check_name VALUE failed_rows
)
SELECT taxi_type, check_name, total_rows, failed_rows,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE CAST(failed_rows AS DOUBLE) / total_rows END AS fail_ratio,
       CASE WHEN failed_rows = 0 THEN 'OK'
            WHEN CAST(failed_rows AS DOUBLE) / total_rows > 0.01 THEN 'FAIL' ELSE 'WARNING' END AS status
FROM long
