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
counts AS (SELECT count(*) AS rows, count(*) - count(station) AS n_0, count(*) - count(seq) AS n_1, count(*) - count(timestamp) AS n_2, count(*) - count(aqi) AS n_3, count(*) - count(pm25) AS n_4, count(*) - count(pm10) AS n_5, count(*) - count(city) AS n_6, count(*) - count(country) AS n_7, count(*) - count(temperature) AS n_8, count(*) - count(humidity) AS n_9, count(*) - count(pressure) AS n_10, count(*) - count(wind_speed) AS n_11, count(*) - count(hour) AS n_12, count(*) - count(day) AS n_13, count(*) - count(month) AS n_14, count(*) - count(day_of_week) AS n_15, count(*) - count(is_weekend) AS n_16, count(*) - count(aqi_lag_1) AS n_17, count(*) - count(aqi_lag_6) AS n_18, count(*) - count(aqi_lag_12) AS n_19, count(*) - count(aqi_lag_24) AS n_20, count(*) - count(pm25_lag_1) AS n_21, count(*) - count(pm25_lag_6) AS n_22, count(*) - count(pm25_lag_12) AS n_23, count(*) - count(pm25_lag_24) AS n_24, count(*) - count(pm10_lag_1) AS n_25, count(*) - count(pm10_lag_6) AS n_26, count(*) - count(pm10_lag_12) AS n_27, count(*) - count(pm10_lag_24) AS n_28, count(*) - count(temperature_lag_1) AS n_29, count(*) - count(temperature_lag_6) AS n_30, count(*) - count(temperature_lag_12) AS n_31, count(*) - count(temperature_lag_24) AS n_32, count(*) - count(humidity_lag_1) AS n_33, count(*) - count(humidity_lag_6) AS n_34, count(*) - count(humidity_lag_12) AS n_35, count(*) - count(humidity_lag_24) AS n_36, count(*) - count(wind_speed_lag_1) AS n_37, count(*) - count(wind_speed_lag_6) AS n_38, count(*) - count(wind_speed_lag_12) AS n_39, count(*) - count(wind_speed_lag_24) AS n_40, count(*) - count(pressure_lag_1) AS n_41, count(*) - count(pressure_lag_6) AS n_42, count(*) - count(pressure_lag_12) AS n_43, count(*) - count(pressure_lag_24) AS n_44, count(*) - count(aqi_rolling_mean_6) AS n_45, count(*) - count(aqi_rolling_std_6) AS n_46, count(*) - count(aqi_rolling_max_6) AS n_47, count(*) - count(aqi_rolling_min_6) AS n_48, count(*) - count(aqi_rolling_mean_12) AS n_49, count(*) - count(aqi_rolling_std_12) AS n_50, count(*) - count(aqi_rolling_max_12) AS n_51, count(*) - count(aqi_rolling_min_12) AS n_52, count(*) - count(aqi_rolling_mean_24) AS n_53, count(*) - count(aqi_rolling_std_24) AS n_54, count(*) - count(aqi_rolling_max_24) AS n_55, count(*) - count(aqi_rolling_min_24) AS n_56, count(*) - count(pm25_rolling_mean_6) AS n_57, count(*) - count(pm25_rolling_std_6) AS n_58, count(*) - count(pm25_rolling_max_6) AS n_59, count(*) - count(pm25_rolling_min_6) AS n_60, count(*) - count(pm25_rolling_mean_12) AS n_61, count(*) - count(pm25_rolling_std_12) AS n_62, count(*) - count(pm25_rolling_max_12) AS n_63, count(*) - count(pm25_rolling_min_12) AS n_64, count(*) - count(pm25_rolling_mean_24) AS n_65, count(*) - count(pm25_rolling_std_24) AS n_66, count(*) - count(pm25_rolling_max_24) AS n_67, count(*) - count(pm25_rolling_min_24) AS n_68, count(*) - count(pm10_rolling_mean_6) AS n_69, count(*) - count(pm10_rolling_std_6) AS n_70, count(*) - count(pm10_rolling_max_6) AS n_71, count(*) - count(pm10_rolling_min_6) AS n_72, count(*) - count(pm10_rolling_mean_12) AS n_73, count(*) - count(pm10_rolling_std_12) AS n_74, count(*) - count(pm10_rolling_max_12) AS n_75, count(*) - count(pm10_rolling_min_12) AS n_76, count(*) - count(pm10_rolling_mean_24) AS n_77, count(*) - count(pm10_rolling_std_24) AS n_78, count(*) - count(pm10_rolling_max_24) AS n_79, count(*) - count(pm10_rolling_min_24) AS n_80, count(*) - count(temperature_rolling_mean_6) AS n_81, count(*) - count(temperature_rolling_std_6) AS n_82, count(*) - count(temperature_rolling_max_6) AS n_83, count(*) - count(temperature_rolling_min_6) AS n_84, count(*) - count(temperature_rolling_mean_12) AS n_85, count(*) - count(temperature_rolling_std_12) AS n_86, count(*) - count(temperature_rolling_max_12) AS n_87, count(*) - count(temperature_rolling_min_12) AS n_88, count(*) - count(temperature_rolling_mean_24) AS n_89, count(*) - count(temperature_rolling_std_24) AS n_90, count(*) - count(temperature_rolling_max_24) AS n_91, count(*) - count(temperature_rolling_min_24) AS n_92, count(*) - count(humidity_rolling_mean_6) AS n_93, count(*) - count(humidity_rolling_std_6) AS n_94, count(*) - count(humidity_rolling_max_6) AS n_95, count(*) - count(humidity_rolling_min_6) AS n_96, count(*) - count(humidity_rolling_mean_12) AS n_97, count(*) - count(humidity_rolling_std_12) AS n_98, count(*) - count(humidity_rolling_max_12) AS n_99, count(*) - count(humidity_rolling_min_12) AS n_100, count(*) - count(humidity_rolling_mean_24) AS n_101, count(*) - count(humidity_rolling_std_24) AS n_102, count(*) - count(humidity_rolling_max_24) AS n_103, count(*) - count(humidity_rolling_min_24) AS n_104, count(*) - count(wind_speed_rolling_mean_6) AS n_105, count(*) - count(wind_speed_rolling_std_6) AS n_106, count(*) - count(wind_speed_rolling_max_6) AS n_107, count(*) - count(wind_speed_rolling_min_6) AS n_108, count(*) - count(wind_speed_rolling_mean_12) AS n_109, count(*) - count(wind_speed_rolling_std_12) AS n_110, count(*) - count(wind_speed_rolling_max_12) AS n_111, count(*) - count(wind_speed_rolling_min_12) AS n_112, count(*) - count(wind_speed_rolling_mean_24) AS n_113, count(*) - count(wind_speed_rolling_std_24) AS n_114, count(*) - count(wind_speed_rolling_max_24) AS n_115, count(*) - count(wind_speed_rolling_min_24) AS n_116, count(*) - count(pressure_rolling_mean_6) AS n_117, count(*) - count(pressure_rolling_std_6) AS n_118, count(*) - count(pressure_rolling_max_6) AS n_119, count(*) - count(pressure_rolling_min_6) AS n_120, count(*) - count(pressure_rolling_mean_12) AS n_121, count(*) - count(pressure_rolling_std_12) AS n_122, count(*) - count(pressure_rolling_max_12) AS n_123, count(*) - count(pressure_rolling_min_12) AS n_124, count(*) - count(pressure_rolling_mean_24) AS n_125, count(*) - count(pressure_rolling_std_24) AS n_126, count(*) - count(pressure_rolling_max_24) AS n_127, count(*) - count(pressure_rolling_min_24) AS n_128, count(*) - count(aqi_change_rate) AS n_129, count(*) - count(heat_index) AS n_130, count(*) - count(pm_ratio) AS n_131, count(*) - count(aqi_category_0) AS n_132, count(*) - count(aqi_category_1) AS n_133, count(*) - count(aqi_category_2) AS n_134, count(*) - count(aqi_category_3) AS n_135, count(*) - count(aqi_category_4) AS n_136, count(*) - count(aqi_category_5) AS n_137, count(*) - count(target_aqi_24h) AS n_138, count(*) - count(target_aqi_48h) AS n_139, count(*) - count(target_aqi_72h) AS n_140, count(*) - count(target_aqi_3day_avg) AS n_141 FROM features)
SELECT "column", position, kind, null_count, rows, 142 AS columns FROM (
SELECT 'station' AS "column", 1 AS position, 'categorical' AS kind, n_0 AS null_count, rows FROM counts UNION ALL SELECT 'seq' AS "column", 2 AS position, 'numeric' AS kind, n_1 AS null_count, rows FROM counts UNION ALL SELECT 'timestamp' AS "column", 3 AS position, 'categorical' AS kind, n_2 AS null_count, rows FROM counts UNION ALL SELECT 'aqi' AS "column", 4 AS position, 'numeric' AS kind, n_3 AS null_count, rows FROM counts UNION ALL SELECT 'pm25' AS "column", 5 AS position, 'numeric' AS kind, n_4 AS null_count, rows FROM counts UNION ALL SELECT 'pm10' AS "column", 6 AS position, 'numeric' AS kind, n_5 AS null_count, rows FROM counts UNION ALL SELECT 'city' AS "column", 7 AS position, 'categorical' AS kind, n_6 AS null_count, rows FROM counts UNION ALL SELECT 'country' AS "column", 8 AS position, 'categorical' AS kind, n_7 AS null_count, rows FROM counts UNION ALL SELECT 'temperature' AS "column", 9 AS position, 'numeric' AS kind, n_8 AS null_count, rows FROM counts UNION ALL SELECT 'humidity' AS "column", 10 AS position, 'numeric' AS kind, n_9 AS null_count, rows FROM counts UNION ALL SELECT 'pressure' AS "column", 11 AS position, 'numeric' AS kind, n_10 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed' AS "column", 12 AS position, 'numeric' AS kind, n_11 AS null_count, rows FROM counts UNION ALL SELECT 'hour' AS "column", 13 AS position, 'numeric' AS kind, n_12 AS null_count, rows FROM counts UNION ALL SELECT 'day' AS "column", 14 AS position, 'numeric' AS kind, n_13 AS null_count, rows FROM counts UNION ALL SELECT 'month' AS "column", 15 AS position, 'numeric' AS kind, n_14 AS null_count, rows FROM counts UNION ALL SELECT 'day_of_week' AS "column", 16 AS position, 'numeric' AS kind, n_15 AS null_count, rows FROM counts UNION ALL SELECT 'is_weekend' AS "column", 17 AS position, 'numeric' AS kind, n_16 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_lag_1' AS "column", 18 AS position, 'numeric' AS kind, n_17 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_lag_6' AS "column", 19 AS position, 'numeric' AS kind, n_18 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_lag_12' AS "column", 20 AS position, 'numeric' AS kind, n_19 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_lag_24' AS "column", 21 AS position, 'numeric' AS kind, n_20 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_lag_1' AS "column", 22 AS position, 'numeric' AS kind, n_21 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_lag_6' AS "column", 23 AS position, 'numeric' AS kind, n_22 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_lag_12' AS "column", 24 AS position, 'numeric' AS kind, n_23 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_lag_24' AS "column", 25 AS position, 'numeric' AS kind, n_24 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_lag_1' AS "column", 26 AS position, 'numeric' AS kind, n_25 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_lag_6' AS "column", 27 AS position, 'numeric' AS kind, n_26 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_lag_12' AS "column", 28 AS position, 'numeric' AS kind, n_27 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_lag_24' AS "column", 29 AS position, 'numeric' AS kind, n_28 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_lag_1' AS "column", 30 AS position, 'numeric' AS kind, n_29 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_lag_6' AS "column", 31 AS position, 'numeric' AS kind, n_30 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_lag_12' AS "column", 32 AS position, 'numeric' AS kind, n_31 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_lag_24' AS "column", 33 AS position, 'numeric' AS kind, n_32 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_lag_1' AS "column", 34 AS position, 'numeric' AS kind, n_33 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_lag_6' AS "column", 35 AS position, 'numeric' AS kind, n_34 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_lag_12' AS "column", 36 AS position, 'numeric' AS kind, n_35 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_lag_24' AS "column", 37 AS position, 'numeric' AS kind, n_36 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_lag_1' AS "column", 38 AS position, 'numeric' AS kind, n_37 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_lag_6' AS "column", 39 AS position, 'numeric' AS kind, n_38 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_lag_12' AS "column", 40 AS position, 'numeric' AS kind, n_39 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_lag_24' AS "column", 41 AS position, 'numeric' AS kind, n_40 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_lag_1' AS "column", 42 AS position, 'numeric' AS kind, n_41 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_lag_6' AS "column", 43 AS position, 'numeric' AS kind, n_42 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_lag_12' AS "column", 44 AS position, 'numeric' AS kind, n_43 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_lag_24' AS "column", 45 AS position, 'numeric' AS kind, n_44 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_mean_6' AS "column", 46 AS position, 'numeric' AS kind, n_45 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_std_6' AS "column", 47 AS position, 'numeric' AS kind, n_46 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_max_6' AS "column", 48 AS position, 'numeric' AS kind, n_47 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_min_6' AS "column", 49 AS position, 'numeric' AS kind, n_48 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_mean_12' AS "column", 50 AS position, 'numeric' AS kind, n_49 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_std_12' AS "column", 51 AS position, 'numeric' AS kind, n_50 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_max_12' AS "column", 52 AS position, 'numeric' AS kind, n_51 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_min_12' AS "column", 53 AS position, 'numeric' AS kind, n_52 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_mean_24' AS "column", 54 AS position, 'numeric' AS kind, n_53 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_std_24' AS "column", 55 AS position, 'numeric' AS kind, n_54 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_max_24' AS "column", 56 AS position, 'numeric' AS kind, n_55 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_rolling_min_24' AS "column", 57 AS position, 'numeric' AS kind, n_56 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_mean_6' AS "column", 58 AS position, 'numeric' AS kind, n_57 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_std_6' AS "column", 59 AS position, 'numeric' AS kind, n_58 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_max_6' AS "column", 60 AS position, 'numeric' AS kind, n_59 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_min_6' AS "column", 61 AS position, 'numeric' AS kind, n_60 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_mean_12' AS "column", 62 AS position, 'numeric' AS kind, n_61 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_std_12' AS "column", 63 AS position, 'numeric' AS kind, n_62 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_max_12' AS "column", 64 AS position, 'numeric' AS kind, n_63 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_min_12' AS "column", 65 AS position, 'numeric' AS kind, n_64 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_mean_24' AS "column", 66 AS position, 'numeric' AS kind, n_65 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_std_24' AS "column", 67 AS position, 'numeric' AS kind, n_66 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_max_24' AS "column", 68 AS position, 'numeric' AS kind, n_67 AS null_count, rows FROM counts UNION ALL SELECT 'pm25_rolling_min_24' AS "column", 69 AS position, 'numeric' AS kind, n_68 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_mean_6' AS "column", 70 AS position, 'numeric' AS kind, n_69 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_std_6' AS "column", 71 AS position, 'numeric' AS kind, n_70 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_max_6' AS "column", 72 AS position, 'numeric' AS kind, n_71 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_min_6' AS "column", 73 AS position, 'numeric' AS kind, n_72 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_mean_12' AS "column", 74 AS position, 'numeric' AS kind, n_73 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_std_12' AS "column", 75 AS position, 'numeric' AS kind, n_74 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_max_12' AS "column", 76 AS position, 'numeric' AS kind, n_75 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_min_12' AS "column", 77 AS position, 'numeric' AS kind, n_76 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_mean_24' AS "column", 78 AS position, 'numeric' AS kind, n_77 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_std_24' AS "column", 79 AS position, 'numeric' AS kind, n_78 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_max_24' AS "column", 80 AS position, 'numeric' AS kind, n_79 AS null_count, rows FROM counts UNION ALL SELECT 'pm10_rolling_min_24' AS "column", 81 AS position, 'numeric' AS kind, n_80 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_mean_6' AS "column", 82 AS position, 'numeric' AS kind, n_81 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_std_6' AS "column", 83 AS position, 'numeric' AS kind, n_82 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_max_6' AS "column", 84 AS position, 'numeric' AS kind, n_83 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_min_6' AS "column", 85 AS position, 'numeric' AS kind, n_84 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_mean_12' AS "column", 86 AS position, 'numeric' AS kind, n_85 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_std_12' AS "column", 87 AS position, 'numeric' AS kind, n_86 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_max_12' AS "column", 88 AS position, 'numeric' AS kind, n_87 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_min_12' AS "column", 89 AS position, 'numeric' AS kind, n_88 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_mean_24' AS "column", 90 AS position, 'numeric' AS kind, n_89 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_std_24' AS "column", 91 AS position, 'numeric' AS kind, n_90 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_max_24' AS "column", 92 AS position, 'numeric' AS kind, n_91 AS null_count, rows FROM counts UNION ALL SELECT 'temperature_rolling_min_24' AS "column", 93 AS position, 'numeric' AS kind, n_92 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_mean_6' AS "column", 94 AS position, 'numeric' AS kind, n_93 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_std_6' AS "column", 95 AS position, 'numeric' AS kind, n_94 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_max_6' AS "column", 96 AS position, 'numeric' AS kind, n_95 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_min_6' AS "column", 97 AS position, 'numeric' AS kind, n_96 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_mean_12' AS "column", 98 AS position, 'numeric' AS kind, n_97 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_std_12' AS "column", 99 AS position, 'numeric' AS kind, n_98 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_max_12' AS "column", 100 AS position, 'numeric' AS kind, n_99 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_min_12' AS "column", 101 AS position, 'numeric' AS kind, n_100 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_mean_24' AS "column", 102 AS position, 'numeric' AS kind, n_101 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_std_24' AS "column", 103 AS position, 'numeric' AS kind, n_102 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_max_24' AS "column", 104 AS position, 'numeric' AS kind, n_103 AS null_count, rows FROM counts UNION ALL SELECT 'humidity_rolling_min_24' AS "column", 105 AS position, 'numeric' AS kind, n_104 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_mean_6' AS "column", 106 AS position, 'numeric' AS kind, n_105 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_std_6' AS "column", 107 AS position, 'numeric' AS kind, n_106 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_max_6' AS "column", 108 AS position, 'numeric' AS kind, n_107 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_min_6' AS "column", 109 AS position, 'numeric' AS kind, n_108 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_mean_12' AS "column", 110 AS position, 'numeric' AS kind, n_109 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_std_12' AS "column", 111 AS position, 'numeric' AS kind, n_110 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_max_12' AS "column", 112 AS position, 'numeric' AS kind, n_111 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_min_12' AS "column", 113 AS position, 'numeric' AS kind, n_112 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_mean_24' AS "column", 114 AS position, 'numeric' AS kind, n_113 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_std_24' AS "column", 115 AS position, 'numeric' AS kind, n_114 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_max_24' AS "column", 116 AS position, 'numeric' AS kind, n_115 AS null_count, rows FROM counts UNION ALL SELECT 'wind_speed_rolling_min_24' AS "column", 117 AS position, 'numeric' AS kind, n_116 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_mean_6' AS "column", 118 AS position, 'numeric' AS kind, n_117 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_std_6' AS "column", 119 AS position, 'numeric' AS kind, n_118 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_max_6' AS "column", 120 AS position, 'numeric' AS kind, n_119 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_min_6' AS "column", 121 AS position, 'numeric' AS kind, n_120 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_mean_12' AS "column", 122 AS position, 'numeric' AS kind, n_121 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_std_12' AS "column", 123 AS position, 'numeric' AS kind, n_122 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_max_12' AS "column", 124 AS position, 'numeric' AS kind, n_123 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_min_12' AS "column", 125 AS position, 'numeric' AS kind, n_124 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_mean_24' AS "column", 126 AS position, 'numeric' AS kind, n_125 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_std_24' AS "column", 127 AS position, 'numeric' AS kind, n_126 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_max_24' AS "column", 128 AS position, 'numeric' AS kind, n_127 AS null_count, rows FROM counts UNION ALL SELECT 'pressure_rolling_min_24' AS "column", 129 AS position, 'numeric' AS kind, n_128 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_change_rate' AS "column", 130 AS position, 'numeric' AS kind, n_129 AS null_count, rows FROM counts UNION ALL SELECT 'heat_index' AS "column", 131 AS position, 'numeric' AS kind, n_130 AS null_count, rows FROM counts UNION ALL SELECT 'pm_ratio' AS "column", 132 AS position, 'numeric' AS kind, n_131 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_category_0' AS "column", 133 AS position, 'numeric' AS kind, n_132 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_category_1' AS "column", 134 AS position, 'numeric' AS kind, n_133 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_category_2' AS "column", 135 AS position, 'numeric' AS kind, n_134 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_category_3' AS "column", 136 AS position, 'numeric' AS kind, n_135 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_category_4' AS "column", 137 AS position, 'numeric' AS kind, n_136 AS null_count, rows FROM counts UNION ALL SELECT 'aqi_category_5' AS "column", 138 AS position, 'numeric' AS kind, n_137 AS null_count, rows FROM counts UNION ALL SELECT 'target_aqi_24h' AS "column", 139 AS position, 'numeric' AS kind, n_138 AS null_count, rows FROM counts UNION ALL SELECT 'target_aqi_48h' AS "column", 140 AS position, 'numeric' AS kind, n_139 AS null_count, rows FROM counts UNION ALL SELECT 'target_aqi_72h' AS "column", 141 AS position, 'numeric' AS kind, n_140 AS null_count, rows FROM counts UNION ALL SELECT 'target_aqi_3day_avg' AS "column", 142 AS position, 'numeric' AS kind, n_141 AS null_count, rows FROM counts)
