SELECT DISTINCT * FROM raw
