WITH air AS (SELECT DISTINCT * FROM air_readings),
airb AS (SELECT *, ((epoch_us(timestamp) // 3600000000) + CASE WHEN (epoch_us(timestamp) - (epoch_us(timestamp) // 3600000000) * 3600000000) > 1800000000 OR ((epoch_us(timestamp) - (epoch_us(timestamp) // 3600000000) * 3600000000) = 1800000000 AND (epoch_us(timestamp) // 3600000000) % 2 = 1) THEN 1 ELSE 0 END) AS bh FROM air),
wx AS (SELECT DISTINCT * FROM weather_readings),
wxp AS (SELECT station, seq, CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts, temperature, humidity, pressure, wind_speed FROM wx),
wxb AS (SELECT *, ((epoch_us(ts) // 3600000000) + CASE WHEN (epoch_us(ts) - (epoch_us(ts) // 3600000000) * 3600000000) > 1800000000 OR ((epoch_us(ts) - (epoch_us(ts) // 3600000000) * 3600000000) = 1800000000 AND (epoch_us(ts) // 3600000000) % 2 = 1) THEN 1 ELSE 0 END) AS bh FROM wxp WHERE ts IS NOT NULL)
SELECT a.station, a.seq, a.timestamp, a.aqi, a.pm25, a.pm10, a.city, a.country, w.seq AS weather_seq,
       w.temperature, w.humidity, w.pressure, w.wind_speed
FROM airb a JOIN wxb w ON a.station = w.station AND a.bh = w.bh
