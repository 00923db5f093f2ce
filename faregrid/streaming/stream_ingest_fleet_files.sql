SELECT 'yellow' AS fleet, count(*) AS rows_staged FROM yellow_trips
UNION ALL
SELECT 'green', count(*) FROM green_trips
