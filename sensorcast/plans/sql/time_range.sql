SELECT * FROM air_readings
WHERE timestamp BETWEEN TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 7 DAY AND TIMESTAMP '2024-07-01 00:00:00'
