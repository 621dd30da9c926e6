SELECT * FROM air_readings
WHERE date_trunc('hour', received_at) = (SELECT max(date_trunc('hour', received_at)) FROM air_readings)
