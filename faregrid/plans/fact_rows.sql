-- Shared definitions for the reference SQL: the unified raw trips, the
-- conformed fact rows on or after 2024-01-01 and the cleaned zone dimension,
-- over the tables yellow_trips, green_trips and zone_lookup.
WITH raw AS (
    SELECT 'yellow' AS taxi_type, vendor_id,
           tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
           CAST(ratecode_id AS BIGINT) AS ratecode_id,
           pu_location_id AS pickup_location_id, do_location_id AS dropoff_location_id,
           payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
           CAST(NULL AS BIGINT) AS trip_type
    FROM yellow_trips
    UNION ALL
    SELECT 'green', vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime,
           CAST(passenger_count AS BIGINT), trip_distance, CAST(ratecode_id AS BIGINT),
           pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           CAST(NULL AS DOUBLE), CAST(trip_type AS BIGINT)
    FROM green_trips
),
conformed AS (
    SELECT taxi_type,
           date_trunc('second', pickup_datetime) AS pickup_datetime,
           date_trunc('second', dropoff_datetime) AS dropoff_datetime,
           coalesce(CASE WHEN isnan(trip_distance) THEN 0 ELSE trip_distance END, 0) AS trip_distance,
           coalesce(CASE WHEN isnan(fare_amount) THEN 0 ELSE fare_amount END, 0) AS fare_amount,
           coalesce(CASE WHEN isnan(tip_amount) THEN 0 ELSE tip_amount END, 0) AS tip_amount,
           coalesce(CASE WHEN isnan(total_amount) THEN 0 ELSE total_amount END, 0) AS total_amount,
           coalesce(CASE WHEN isnan(extra) THEN 0 ELSE extra END, 0) AS extra,
           coalesce(CASE WHEN isnan(mta_tax) THEN 0 ELSE mta_tax END, 0) AS mta_tax,
           coalesce(CASE WHEN isnan(tolls_amount) THEN 0 ELSE tolls_amount END, 0) AS tolls_amount,
           coalesce(CASE WHEN isnan(improvement_surcharge) THEN 0 ELSE improvement_surcharge END, 0) AS improvement_surcharge,
           coalesce(CASE WHEN isnan(congestion_surcharge) THEN 0 ELSE congestion_surcharge END, 0) AS congestion_surcharge,
           CASE WHEN isnan(airport_fee) THEN NULL ELSE airport_fee END AS airport_fee,
           CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                ELSE 'Unknown' END AS vendor_id,
           coalesce(pickup_location_id, 0) AS pickup_location_id,
           coalesce(dropoff_location_id, 0) AS dropoff_location_id,
           CAST(coalesce(passenger_count, 0) AS SMALLINT) AS passenger_count,
           CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
                ELSE 'Unknown' END AS payment_type,
           CASE ratecode_id WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
                WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare'
                WHEN 6 THEN 'Group ride' ELSE 'Unknown' END AS ratecode,
           CAST(trip_type AS VARCHAR) AS trip_type,
           CAST(pickup_datetime AS DATE) AS pickup_date
    FROM raw
),
fact AS (
    SELECT * FROM conformed WHERE pickup_date >= DATE '2024-01-01'
),
timed AS (
    SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS secs,
           total_amount / (CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE) / 3600.0) AS rate
    FROM fact
    WHERE dropoff_datetime > pickup_datetime
      AND date_diff('second', pickup_datetime, dropoff_datetime) >= 60
),
zones AS (
    SELECT CAST(location_id AS BIGINT) AS location_id,
           CASE WHEN borough IS NULL OR borough = 'N/A' THEN '' ELSE borough END AS borough,
           CASE WHEN zone IS NULL OR zone = 'N/A' THEN '' ELSE zone END AS zone,
           CASE WHEN service_zone IS NULL OR service_zone = 'N/A' THEN '' ELSE service_zone END AS service_zone
    FROM zone_lookup
)
