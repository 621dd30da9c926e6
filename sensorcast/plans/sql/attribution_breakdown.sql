WITH air AS (SELECT DISTINCT * FROM air_readings),
airb AS (SELECT *, ((epoch_us(timestamp) // 3600000000) + CASE WHEN (epoch_us(timestamp) - (epoch_us(timestamp) // 3600000000) * 3600000000) > 1800000000 OR ((epoch_us(timestamp) - (epoch_us(timestamp) // 3600000000) * 3600000000) = 1800000000 AND (epoch_us(timestamp) // 3600000000) % 2 = 1) THEN 1 ELSE 0 END) AS bh FROM air),
aird AS (SELECT * FROM airb QUALIFY row_number() OVER (PARTITION BY station, bh ORDER BY timestamp DESC, seq DESC) = 1),
wx AS (SELECT DISTINCT * FROM weather_readings),
wxp AS (SELECT station, seq, CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts, temperature, humidity, pressure, wind_speed FROM wx),
wxb AS (SELECT *, ((epoch_us(ts) // 3600000000) + CASE WHEN (epoch_us(ts) - (epoch_us(ts) // 3600000000) * 3600000000) > 1800000000 OR ((epoch_us(ts) - (epoch_us(ts) // 3600000000) * 3600000000) = 1800000000 AND (epoch_us(ts) // 3600000000) % 2 = 1) THEN 1 ELSE 0 END) AS bh FROM wxp WHERE ts IS NOT NULL),
wxd AS (SELECT * FROM wxb QUALIFY row_number() OVER (PARTITION BY station, bh ORDER BY ts DESC, seq DESC) = 1),
j AS (SELECT a.station, a.seq, a.timestamp, a.aqi, a.pm25, a.pm10, a.city, a.country,
             w.temperature, w.humidity, w.pressure, w.wind_speed
      FROM aird a JOIN wxd w ON a.station = w.station AND a.bh = w.bh),
win AS (SELECT *, lag(aqi, 1) OVER s AS aqi_lag_1, lag(aqi, 6) OVER s AS aqi_lag_6, lag(aqi, 12) OVER s AS aqi_lag_12, lag(aqi, 24) OVER s AS aqi_lag_24, lag(pm25, 1) OVER s AS pm25_lag_1, lag(pm25, 6) OVER s AS pm25_lag_6, lag(pm25, 12) OVER s AS pm25_lag_12, lag(pm25, 24) OVER s AS pm25_lag_24, lag(pm10, 1) OVER s AS pm10_lag_1, lag(pm10, 6) OVER s AS pm10_lag_6, lag(pm10, 12) OVER s AS pm10_lag_12, lag(pm10, 24) OVER s AS pm10_lag_24, lag(temperature, 1) OVER s AS temperature_lag_1, lag(temperature, 6) OVER s AS temperature_lag_6, lag(temperature, 12) OVER s AS temperature_lag_12, lag(temperature, 24) OVER s AS temperature_lag_24, lag(humidity, 1) OVER s AS humidity_lag_1, lag(humidity, 6) OVER s AS humidity_lag_6, lag(humidity, 12) OVER s AS humidity_lag_12, lag(humidity, 24) OVER s AS humidity_lag_24, lag(wind_speed, 1) OVER s AS wind_speed_lag_1, lag(wind_speed, 6) OVER s AS wind_speed_lag_6, lag(wind_speed, 12) OVER s AS wind_speed_lag_12, lag(wind_speed, 24) OVER s AS wind_speed_lag_24, lag(pressure, 1) OVER s AS pressure_lag_1, lag(pressure, 6) OVER s AS pressure_lag_6, lag(pressure, 12) OVER s AS pressure_lag_12, lag(pressure, 24) OVER s AS pressure_lag_24, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(avg(aqi) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_mean_6, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(stddev_samp(aqi) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_std_6, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(max(aqi) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_max_6, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(min(aqi) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_min_6, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(avg(aqi) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_mean_12, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(stddev_samp(aqi) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_std_12, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(max(aqi) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_max_12, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(min(aqi) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_min_12, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(avg(aqi) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_mean_24, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(stddev_samp(aqi) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_std_24, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(max(aqi) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_max_24, CASE WHEN count(aqi) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(min(aqi) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS aqi_rolling_min_24, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(avg(pm25) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_mean_6, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(stddev_samp(pm25) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_std_6, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(max(pm25) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_max_6, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(min(pm25) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_min_6, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(avg(pm25) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_mean_12, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(stddev_samp(pm25) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_std_12, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(max(pm25) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_max_12, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(min(pm25) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_min_12, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(avg(pm25) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_mean_24, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(stddev_samp(pm25) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_std_24, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(max(pm25) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_max_24, CASE WHEN count(pm25) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(min(pm25) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm25_rolling_min_24, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(avg(pm10) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_mean_6, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(stddev_samp(pm10) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_std_6, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(max(pm10) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_max_6, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(min(pm10) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_min_6, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(avg(pm10) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_mean_12, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(stddev_samp(pm10) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_std_12, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(max(pm10) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_max_12, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(min(pm10) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_min_12, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(avg(pm10) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_mean_24, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(stddev_samp(pm10) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_std_24, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(max(pm10) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_max_24, CASE WHEN count(pm10) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(min(pm10) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pm10_rolling_min_24, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(avg(temperature) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_mean_6, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(stddev_samp(temperature) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_std_6, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(max(temperature) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_max_6, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(min(temperature) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_min_6, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(avg(temperature) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_mean_12, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(stddev_samp(temperature) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_std_12, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(max(temperature) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_max_12, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(min(temperature) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_min_12, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(avg(temperature) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_mean_24, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(stddev_samp(temperature) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_std_24, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(max(temperature) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_max_24, CASE WHEN count(temperature) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(min(temperature) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS temperature_rolling_min_24, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(avg(humidity) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_mean_6, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(stddev_samp(humidity) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_std_6, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(max(humidity) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_max_6, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(min(humidity) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_min_6, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(avg(humidity) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_mean_12, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(stddev_samp(humidity) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_std_12, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(max(humidity) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_max_12, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(min(humidity) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_min_12, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(avg(humidity) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_mean_24, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(stddev_samp(humidity) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_std_24, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(max(humidity) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_max_24, CASE WHEN count(humidity) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(min(humidity) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS humidity_rolling_min_24, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(avg(wind_speed) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_mean_6, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(stddev_samp(wind_speed) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_std_6, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(max(wind_speed) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_max_6, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(min(wind_speed) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_min_6, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(avg(wind_speed) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_mean_12, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(stddev_samp(wind_speed) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_std_12, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(max(wind_speed) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_max_12, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(min(wind_speed) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_min_12, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(avg(wind_speed) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_mean_24, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(stddev_samp(wind_speed) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_std_24, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(max(wind_speed) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_max_24, CASE WHEN count(wind_speed) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(min(wind_speed) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS wind_speed_rolling_min_24, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(avg(pressure) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_mean_6, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(stddev_samp(pressure) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_std_6, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(max(pressure) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_max_6, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6 THEN CAST(min(pressure) OVER (s ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_min_6, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(avg(pressure) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_mean_12, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(stddev_samp(pressure) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_std_12, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(max(pressure) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_max_12, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12 THEN CAST(min(pressure) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_min_12, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(avg(pressure) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_mean_24, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(stddev_samp(pressure) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_std_24, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(max(pressure) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_max_24, CASE WHEN count(pressure) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 THEN CAST(min(pressure) OVER (s ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS pressure_rolling_min_24, last_value(aqi IGNORE NULLS) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _prev_aqi, lead(aqi, 24) OVER s AS target_aqi_24h, lead(aqi, 48) OVER s AS target_aqi_48h, lead(aqi, 72) OVER s AS target_aqi_72h
        FROM j WINDOW s AS (PARTITION BY station ORDER BY timestamp, seq)),
rowf AS (SELECT *, hour(timestamp) AS hour, day(timestamp) AS day, month(timestamp) AS month,
                isodow(timestamp) - 1 AS day_of_week, CASE WHEN isodow(timestamp) >= 6 THEN 1 ELSE 0 END AS is_weekend,
                CASE WHEN _prev_aqi IS NULL OR _prev_aqi = 0 THEN NULL ELSE coalesce(aqi, _prev_aqi) / _prev_aqi - 1 END AS aqi_change_rate,
                temperature + 0.5 * humidity AS heat_index,
                pm25 / (pm10 + 1e-6) AS pm_ratio,
                CASE WHEN aqi <= 0 THEN NULL WHEN aqi <= 50 THEN 0 WHEN aqi <= 100 THEN 1 WHEN aqi <= 150 THEN 2 WHEN aqi <= 200 THEN 3 WHEN aqi <= 300 THEN 4 WHEN aqi > 300 THEN 5 END AS _band,
                (coalesce(target_aqi_24h, 0) + coalesce(target_aqi_48h, 0) + coalesce(target_aqi_72h, 0)) / nullif(((CASE WHEN target_aqi_24h IS NULL THEN 0 ELSE 1 END) + (CASE WHEN target_aqi_48h IS NULL THEN 0 ELSE 1 END) + (CASE WHEN target_aqi_72h IS NULL THEN 0 ELSE 1 END)), 0) AS target_aqi_3day_avg
         FROM win),
features AS (SELECT station, seq, timestamp, aqi, pm25, pm10, city, country, temperature, humidity, pressure, wind_speed, hour, day, month, day_of_week, is_weekend, aqi_lag_1, aqi_lag_6, aqi_lag_12, aqi_lag_24, pm25_lag_1, pm25_lag_6, pm25_lag_12, pm25_lag_24, pm10_lag_1, pm10_lag_6, pm10_lag_12, pm10_lag_24, temperature_lag_1, temperature_lag_6, temperature_lag_12, temperature_lag_24, humidity_lag_1, humidity_lag_6, humidity_lag_12, humidity_lag_24, wind_speed_lag_1, wind_speed_lag_6, wind_speed_lag_12, wind_speed_lag_24, pressure_lag_1, pressure_lag_6, pressure_lag_12, pressure_lag_24, aqi_rolling_mean_6, aqi_rolling_std_6, aqi_rolling_max_6, aqi_rolling_min_6, aqi_rolling_mean_12, aqi_rolling_std_12, aqi_rolling_max_12, aqi_rolling_min_12, aqi_rolling_mean_24, aqi_rolling_std_24, aqi_rolling_max_24, aqi_rolling_min_24, pm25_rolling_mean_6, pm25_rolling_std_6, pm25_rolling_max_6, pm25_rolling_min_6, pm25_rolling_mean_12, pm25_rolling_std_12, pm25_rolling_max_12, pm25_rolling_min_12, pm25_rolling_mean_24, pm25_rolling_std_24, pm25_rolling_max_24, pm25_rolling_min_24, pm10_rolling_mean_6, pm10_rolling_std_6, pm10_rolling_max_6, pm10_rolling_min_6, pm10_rolling_mean_12, pm10_rolling_std_12, pm10_rolling_max_12, pm10_rolling_min_12, pm10_rolling_mean_24, pm10_rolling_std_24, pm10_rolling_max_24, pm10_rolling_min_24, temperature_rolling_mean_6, temperature_rolling_std_6, temperature_rolling_max_6, temperature_rolling_min_6, temperature_rolling_mean_12, temperature_rolling_std_12, temperature_rolling_max_12, temperature_rolling_min_12, temperature_rolling_mean_24, temperature_rolling_std_24, temperature_rolling_max_24, temperature_rolling_min_24, humidity_rolling_mean_6, humidity_rolling_std_6, humidity_rolling_max_6, humidity_rolling_min_6, humidity_rolling_mean_12, humidity_rolling_std_12, humidity_rolling_max_12, humidity_rolling_min_12, humidity_rolling_mean_24, humidity_rolling_std_24, humidity_rolling_max_24, humidity_rolling_min_24, wind_speed_rolling_mean_6, wind_speed_rolling_std_6, wind_speed_rolling_max_6, wind_speed_rolling_min_6, wind_speed_rolling_mean_12, wind_speed_rolling_std_12, wind_speed_rolling_max_12, wind_speed_rolling_min_12, wind_speed_rolling_mean_24, wind_speed_rolling_std_24, wind_speed_rolling_max_24, wind_speed_rolling_min_24, pressure_rolling_mean_6, pressure_rolling_std_6, pressure_rolling_max_6, pressure_rolling_min_6, pressure_rolling_mean_12, pressure_rolling_std_12, pressure_rolling_max_12, pressure_rolling_min_12, pressure_rolling_mean_24, pressure_rolling_std_24, pressure_rolling_max_24, pressure_rolling_min_24, aqi_change_rate, heat_index, pm_ratio, CASE WHEN _band = 0 THEN 1 ELSE 0 END AS aqi_category_0, CASE WHEN _band = 1 THEN 1 ELSE 0 END AS aqi_category_1, CASE WHEN _band = 2 THEN 1 ELSE 0 END AS aqi_category_2, CASE WHEN _band = 3 THEN 1 ELSE 0 END AS aqi_category_3, CASE WHEN _band = 4 THEN 1 ELSE 0 END AS aqi_category_4, CASE WHEN _band = 5 THEN 1 ELSE 0 END AS aqi_category_5, target_aqi_24h, target_aqi_48h, target_aqi_72h, target_aqi_3day_avg
             FROM rowf WHERE aqi IS NOT NULL),
sane AS (SELECT station, seq, timestamp, target_aqi_24h, target_aqi_48h, target_aqi_72h,
                 CASE WHEN aqi IS NULL OR isnan(aqi) OR isinf(aqi) THEN 0.0 ELSE CAST(aqi AS DOUBLE) END AS aqi, CASE WHEN aqi_rolling_mean_24 IS NULL OR isnan(aqi_rolling_mean_24) OR isinf(aqi_rolling_mean_24) THEN 0.0 ELSE CAST(aqi_rolling_mean_24 AS DOUBLE) END AS aqi_rolling_mean_24, CASE WHEN pm25 IS NULL OR isnan(pm25) OR isinf(pm25) THEN 0.0 ELSE CAST(pm25 AS DOUBLE) END AS pm25, CASE WHEN temperature IS NULL OR isnan(temperature) OR isinf(temperature) THEN 0.0 ELSE CAST(temperature AS DOUBLE) END AS temperature, CASE WHEN humidity IS NULL OR isnan(humidity) OR isinf(humidity) THEN 0.0 ELSE CAST(humidity AS DOUBLE) END AS humidity, CASE WHEN wind_speed IS NULL OR isnan(wind_speed) OR isinf(wind_speed) THEN 0.0 ELSE CAST(wind_speed AS DOUBLE) END AS wind_speed FROM features),
bg AS (SELECT avg(aqi) AS m_aqi, avg(aqi_rolling_mean_24) AS m_aqi_rolling_mean_24, avg(pm25) AS m_pm25, avg(temperature) AS m_temperature, avg(humidity) AS m_humidity, avg(wind_speed) AS m_wind_speed FROM sane),
expl AS (SELECT s.station, s.seq, '24h' AS horizon, 'aqi' AS feature, s.aqi AS value, (0.5) * (s.aqi - b.m_aqi) AS phi, 10.0 + (0.5) * b.m_aqi + (0.3) * b.m_aqi_rolling_mean_24 + (0.1) * b.m_pm25 + (-0.2) * b.m_temperature + (0.5) * b.m_humidity + (-2.0) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '24h' AS horizon, 'aqi_rolling_mean_24' AS feature, s.aqi_rolling_mean_24 AS value, (0.3) * (s.aqi_rolling_mean_24 - b.m_aqi_rolling_mean_24) AS phi, 10.0 + (0.5) * b.m_aqi + (0.3) * b.m_aqi_rolling_mean_24 + (0.1) * b.m_pm25 + (-0.2) * b.m_temperature + (0.5) * b.m_humidity + (-2.0) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '24h' AS horizon, 'pm25' AS feature, s.pm25 AS value, (0.1) * (s.pm25 - b.m_pm25) AS phi, 10.0 + (0.5) * b.m_aqi + (0.3) * b.m_aqi_rolling_mean_24 + (0.1) * b.m_pm25 + (-0.2) * b.m_temperature + (0.5) * b.m_humidity + (-2.0) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '24h' AS horizon, 'temperature' AS feature, s.temperature AS value, (-0.2) * (s.temperature - b.m_temperature) AS phi, 10.0 + (0.5) * b.m_aqi + (0.3) * b.m_aqi_rolling_mean_24 + (0.1) * b.m_pm25 + (-0.2) * b.m_temperature + (0.5) * b.m_humidity + (-2.0) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '24h' AS horizon, 'humidity' AS feature, s.humidity AS value, (0.5) * (s.humidity - b.m_humidity) AS phi, 10.0 + (0.5) * b.m_aqi + (0.3) * b.m_aqi_rolling_mean_24 + (0.1) * b.m_pm25 + (-0.2) * b.m_temperature + (0.5) * b.m_humidity + (-2.0) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '24h' AS horizon, 'wind_speed' AS feature, s.wind_speed AS value, (-2.0) * (s.wind_speed - b.m_wind_speed) AS phi, 10.0 + (0.5) * b.m_aqi + (0.3) * b.m_aqi_rolling_mean_24 + (0.1) * b.m_pm25 + (-0.2) * b.m_temperature + (0.5) * b.m_humidity + (-2.0) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '48h' AS horizon, 'aqi' AS feature, s.aqi AS value, (0.3) * (s.aqi - b.m_aqi) AS phi, 20.0 + (0.3) * b.m_aqi + (0.5) * b.m_aqi_rolling_mean_24 + (0.05) * b.m_pm25 + (-0.1) * b.m_temperature + (0.4) * b.m_humidity + (-1.5) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '48h' AS horizon, 'aqi_rolling_mean_24' AS feature, s.aqi_rolling_mean_24 AS value, (0.5) * (s.aqi_rolling_mean_24 - b.m_aqi_rolling_mean_24) AS phi, 20.0 + (0.3) * b.m_aqi + (0.5) * b.m_aqi_rolling_mean_24 + (0.05) * b.m_pm25 + (-0.1) * b.m_temperature + (0.4) * b.m_humidity + (-1.5) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '48h' AS horizon, 'pm25' AS feature, s.pm25 AS value, (0.05) * (s.pm25 - b.m_pm25) AS phi, 20.0 + (0.3) * b.m_aqi + (0.5) * b.m_aqi_rolling_mean_24 + (0.05) * b.m_pm25 + (-0.1) * b.m_temperature + (0.4) * b.m_humidity + (-1.5) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '48h' AS horizon, 'temperature' AS feature, s.temperature AS value, (-0.1) * (s.temperature - b.m_temperature) AS phi, 20.0 + (0.3) * b.m_aqi + (0.5) * b.m_aqi_rolling_mean_24 + (0.05) * b.m_pm25 + (-0.1) * b.m_temperature + (0.4) * b.m_humidity + (-1.5) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '48h' AS horizon, 'humidity' AS feature, s.humidity AS value, (0.4) * (s.humidity - b.m_humidity) AS phi, 20.0 + (0.3) * b.m_aqi + (0.5) * b.m_aqi_rolling_mean_24 + (0.05) * b.m_pm25 + (-0.1) * b.m_temperature + (0.4) * b.m_humidity + (-1.5) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '48h' AS horizon, 'wind_speed' AS feature, s.wind_speed AS value, (-1.5) * (s.wind_speed - b.m_wind_speed) AS phi, 20.0 + (0.3) * b.m_aqi + (0.5) * b.m_aqi_rolling_mean_24 + (0.05) * b.m_pm25 + (-0.1) * b.m_temperature + (0.4) * b.m_humidity + (-1.5) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '72h' AS horizon, 'aqi' AS feature, s.aqi AS value, (0.2) * (s.aqi - b.m_aqi) AS phi, 30.0 + (0.2) * b.m_aqi + (0.6) * b.m_aqi_rolling_mean_24 + (0.02) * b.m_pm25 + (-0.05) * b.m_temperature + (0.3) * b.m_humidity + (-1.0) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '72h' AS horizon, 'aqi_rolling_mean_24' AS feature, s.aqi_rolling_mean_24 AS value, (0.6) * (s.aqi_rolling_mean_24 - b.m_aqi_rolling_mean_24) AS phi, 30.0 + (0.2) * b.m_aqi + (0.6) * b.m_aqi_rolling_mean_24 + (0.02) * b.m_pm25 + (-0.05) * b.m_temperature + (0.3) * b.m_humidity + (-1.0) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '72h' AS horizon, 'pm25' AS feature, s.pm25 AS value, (0.02) * (s.pm25 - b.m_pm25) AS phi, 30.0 + (0.2) * b.m_aqi + (0.6) * b.m_aqi_rolling_mean_24 + (0.02) * b.m_pm25 + (-0.05) * b.m_temperature + (0.3) * b.m_humidity + (-1.0) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '72h' AS horizon, 'temperature' AS feature, s.temperature AS value, (-0.05) * (s.temperature - b.m_temperature) AS phi, 30.0 + (0.2) * b.m_aqi + (0.6) * b.m_aqi_rolling_mean_24 + (0.02) * b.m_pm25 + (-0.05) * b.m_temperature + (0.3) * b.m_humidity + (-1.0) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '72h' AS horizon, 'humidity' AS feature, s.humidity AS value, (0.3) * (s.humidity - b.m_humidity) AS phi, 30.0 + (0.2) * b.m_aqi + (0.6) * b.m_aqi_rolling_mean_24 + (0.02) * b.m_pm25 + (-0.05) * b.m_temperature + (0.3) * b.m_humidity + (-1.0) * b.m_wind_speed AS base_value FROM sane s, bg b UNION ALL SELECT s.station, s.seq, '72h' AS horizon, 'wind_speed' AS feature, s.wind_speed AS value, (-1.0) * (s.wind_speed - b.m_wind_speed) AS phi, 30.0 + (0.2) * b.m_aqi + (0.6) * b.m_aqi_rolling_mean_24 + (0.02) * b.m_pm25 + (-0.05) * b.m_temperature + (0.3) * b.m_humidity + (-1.0) * b.m_wind_speed AS base_value FROM sane s, bg b)
SELECT station, seq, horizon,
       CAST(row_number() OVER w AS INTEGER) AS step, feature, phi, base_value,
       base_value + sum(phi) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM expl WINDOW w AS (PARTITION BY station, seq, horizon ORDER BY round_even(abs(phi), 9) DESC, feature)
