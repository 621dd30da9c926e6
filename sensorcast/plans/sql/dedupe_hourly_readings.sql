WITH air AS (SELECT DISTINCT * FROM air_readings),
airb AS (SELECT *, ((epoch_us(timestamp) // 3600000000) + CASE WHEN (epoch_us(timestamp) - (epoch_us(timestamp) // 3600000000) * 3600000000) > 1800000000 OR ((epoch_us(timestamp) - (epoch_us(timestamp) // 3600000000) * 3600000000) = 1800000000 AND (epoch_us(timestamp) // 3600000000) % 2 = 1) THEN 1 ELSE 0 END) AS bh FROM air)
SELECT station, make_timestamp(bh * 3600000000) AS bucket, seq, timestamp, aqi, pm25, pm10, city, country,
       count(*) OVER (PARTITION BY station, bh) AS readings
FROM airb QUALIFY row_number() OVER (PARTITION BY station, bh ORDER BY timestamp DESC, seq DESC) = 1
