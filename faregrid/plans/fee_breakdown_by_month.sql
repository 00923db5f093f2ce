SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, taxi_type, count(*) AS trips_count,
       sum(fare_amount) AS fare_amount, sum(extra) AS extra, sum(mta_tax) AS mta_tax,
       sum(tip_amount) AS tip_amount, sum(tolls_amount) AS tolls_amount,
       sum(improvement_surcharge) AS improvement_surcharge, sum(congestion_surcharge) AS congestion_surcharge,
       sum(airport_fee) AS airport_fee, sum(total_amount) AS total_amount
FROM fact GROUP BY 1, 2
