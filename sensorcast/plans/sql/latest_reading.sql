SELECT * FROM (SELECT DISTINCT * FROM air_readings)
QUALIFY row_number() OVER (PARTITION BY station ORDER BY timestamp DESC, seq DESC) = 1
