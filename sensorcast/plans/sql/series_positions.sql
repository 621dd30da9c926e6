SELECT station, seq, timestamp, row_number() OVER (PARTITION BY station ORDER BY timestamp, seq) AS position
FROM (SELECT DISTINCT * FROM air_readings)
