SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, taxi_type, payment_type,
       count(*) AS refund_lines, sum(total_amount) AS refunded_amount
FROM fact WHERE total_amount < 0 GROUP BY 1, 2, 3
