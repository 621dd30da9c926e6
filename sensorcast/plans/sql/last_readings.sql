SELECT *, CAST(row_number() OVER (PARTITION BY station ORDER BY timestamp DESC, seq DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT * FROM air_readings)
QUALIFY position <= 168
