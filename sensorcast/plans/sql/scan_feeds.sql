SELECT station, seq, timestamp, aqi, pm25, pm10, city, country, received_at FROM air_readings
