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
long AS (UNPIVOT (SELECT CAST(aqi AS DOUBLE) AS aqi, CAST(pm25 AS DOUBLE) AS pm25, CAST(pm10 AS DOUBLE) AS pm10, CAST(temperature AS DOUBLE) AS temperature, CAST(humidity AS DOUBLE) AS humidity, CAST(pressure AS DOUBLE) AS pressure, CAST(wind_speed AS DOUBLE) AS wind_speed, CAST(hour AS DOUBLE) AS hour, CAST(day AS DOUBLE) AS day, CAST(month AS DOUBLE) AS month, CAST(day_of_week AS DOUBLE) AS day_of_week, CAST(is_weekend AS DOUBLE) AS is_weekend, CAST(aqi_lag_1 AS DOUBLE) AS aqi_lag_1, CAST(aqi_lag_6 AS DOUBLE) AS aqi_lag_6, CAST(aqi_lag_12 AS DOUBLE) AS aqi_lag_12, CAST(aqi_lag_24 AS DOUBLE) AS aqi_lag_24, CAST(pm25_lag_1 AS DOUBLE) AS pm25_lag_1, CAST(pm25_lag_6 AS DOUBLE) AS pm25_lag_6, CAST(pm25_lag_12 AS DOUBLE) AS pm25_lag_12, CAST(pm25_lag_24 AS DOUBLE) AS pm25_lag_24, CAST(pm10_lag_1 AS DOUBLE) AS pm10_lag_1, CAST(pm10_lag_6 AS DOUBLE) AS pm10_lag_6, CAST(pm10_lag_12 AS DOUBLE) AS pm10_lag_12, CAST(pm10_lag_24 AS DOUBLE) AS pm10_lag_24, CAST(temperature_lag_1 AS DOUBLE) AS temperature_lag_1, CAST(temperature_lag_6 AS DOUBLE) AS temperature_lag_6, CAST(temperature_lag_12 AS DOUBLE) AS temperature_lag_12, CAST(temperature_lag_24 AS DOUBLE) AS temperature_lag_24, CAST(humidity_lag_1 AS DOUBLE) AS humidity_lag_1, CAST(humidity_lag_6 AS DOUBLE) AS humidity_lag_6, CAST(humidity_lag_12 AS DOUBLE) AS humidity_lag_12, CAST(humidity_lag_24 AS DOUBLE) AS humidity_lag_24, CAST(wind_speed_lag_1 AS DOUBLE) AS wind_speed_lag_1, CAST(wind_speed_lag_6 AS DOUBLE) AS wind_speed_lag_6, CAST(wind_speed_lag_12 AS DOUBLE) AS wind_speed_lag_12, CAST(wind_speed_lag_24 AS DOUBLE) AS wind_speed_lag_24, CAST(pressure_lag_1 AS DOUBLE) AS pressure_lag_1, CAST(pressure_lag_6 AS DOUBLE) AS pressure_lag_6, CAST(pressure_lag_12 AS DOUBLE) AS pressure_lag_12, CAST(pressure_lag_24 AS DOUBLE) AS pressure_lag_24, CAST(aqi_rolling_mean_6 AS DOUBLE) AS aqi_rolling_mean_6, CAST(aqi_rolling_std_6 AS DOUBLE) AS aqi_rolling_std_6, CAST(aqi_rolling_max_6 AS DOUBLE) AS aqi_rolling_max_6, CAST(aqi_rolling_min_6 AS DOUBLE) AS aqi_rolling_min_6, CAST(aqi_rolling_mean_12 AS DOUBLE) AS aqi_rolling_mean_12, CAST(aqi_rolling_std_12 AS DOUBLE) AS aqi_rolling_std_12, CAST(aqi_rolling_max_12 AS DOUBLE) AS aqi_rolling_max_12, CAST(aqi_rolling_min_12 AS DOUBLE) AS aqi_rolling_min_12, CAST(aqi_rolling_mean_24 AS DOUBLE) AS aqi_rolling_mean_24, CAST(aqi_rolling_std_24 AS DOUBLE) AS aqi_rolling_std_24, CAST(aqi_rolling_max_24 AS DOUBLE) AS aqi_rolling_max_24, CAST(aqi_rolling_min_24 AS DOUBLE) AS aqi_rolling_min_24, CAST(pm25_rolling_mean_6 AS DOUBLE) AS pm25_rolling_mean_6, CAST(pm25_rolling_std_6 AS DOUBLE) AS pm25_rolling_std_6, CAST(pm25_rolling_max_6 AS DOUBLE) AS pm25_rolling_max_6, CAST(pm25_rolling_min_6 AS DOUBLE) AS pm25_rolling_min_6, CAST(pm25_rolling_mean_12 AS DOUBLE) AS pm25_rolling_mean_12, CAST(pm25_rolling_std_12 AS DOUBLE) AS pm25_rolling_std_12, CAST(pm25_rolling_max_12 AS DOUBLE) AS pm25_rolling_max_12, CAST(pm25_rolling_min_12 AS DOUBLE) AS pm25_rolling_min_12, CAST(pm25_rolling_mean_24 AS DOUBLE) AS pm25_rolling_mean_24, CAST(pm25_rolling_std_24 AS DOUBLE) AS pm25_rolling_std_24, CAST(pm25_rolling_max_24 AS DOUBLE) AS pm25_rolling_max_24, CAST(pm25_rolling_min_24 AS DOUBLE) AS pm25_rolling_min_24, CAST(pm10_rolling_mean_6 AS DOUBLE) AS pm10_rolling_mean_6, CAST(pm10_rolling_std_6 AS DOUBLE) AS pm10_rolling_std_6, CAST(pm10_rolling_max_6 AS DOUBLE) AS pm10_rolling_max_6, CAST(pm10_rolling_min_6 AS DOUBLE) AS pm10_rolling_min_6, CAST(pm10_rolling_mean_12 AS DOUBLE) AS pm10_rolling_mean_12, CAST(pm10_rolling_std_12 AS DOUBLE) AS pm10_rolling_std_12, CAST(pm10_rolling_max_12 AS DOUBLE) AS pm10_rolling_max_12, CAST(pm10_rolling_min_12 AS DOUBLE) AS pm10_rolling_min_12, CAST(pm10_rolling_mean_24 AS DOUBLE) AS pm10_rolling_mean_24, CAST(pm10_rolling_std_24 AS DOUBLE) AS pm10_rolling_std_24, CAST(pm10_rolling_max_24 AS DOUBLE) AS pm10_rolling_max_24, CAST(pm10_rolling_min_24 AS DOUBLE) AS pm10_rolling_min_24, CAST(temperature_rolling_mean_6 AS DOUBLE) AS temperature_rolling_mean_6, CAST(temperature_rolling_std_6 AS DOUBLE) AS temperature_rolling_std_6, CAST(temperature_rolling_max_6 AS DOUBLE) AS temperature_rolling_max_6, CAST(temperature_rolling_min_6 AS DOUBLE) AS temperature_rolling_min_6, CAST(temperature_rolling_mean_12 AS DOUBLE) AS temperature_rolling_mean_12, CAST(temperature_rolling_std_12 AS DOUBLE) AS temperature_rolling_std_12, CAST(temperature_rolling_max_12 AS DOUBLE) AS temperature_rolling_max_12, CAST(temperature_rolling_min_12 AS DOUBLE) AS temperature_rolling_min_12, CAST(temperature_rolling_mean_24 AS DOUBLE) AS temperature_rolling_mean_24, CAST(temperature_rolling_std_24 AS DOUBLE) AS temperature_rolling_std_24, CAST(temperature_rolling_max_24 AS DOUBLE) AS temperature_rolling_max_24, CAST(temperature_rolling_min_24 AS DOUBLE) AS temperature_rolling_min_24, CAST(humidity_rolling_mean_6 AS DOUBLE) AS humidity_rolling_mean_6, CAST(humidity_rolling_std_6 AS DOUBLE) AS humidity_rolling_std_6, CAST(humidity_rolling_max_6 AS DOUBLE) AS humidity_rolling_max_6, CAST(humidity_rolling_min_6 AS DOUBLE) AS humidity_rolling_min_6, CAST(humidity_rolling_mean_12 AS DOUBLE) AS humidity_rolling_mean_12, CAST(humidity_rolling_std_12 AS DOUBLE) AS humidity_rolling_std_12, CAST(humidity_rolling_max_12 AS DOUBLE) AS humidity_rolling_max_12, CAST(humidity_rolling_min_12 AS DOUBLE) AS humidity_rolling_min_12, CAST(humidity_rolling_mean_24 AS DOUBLE) AS humidity_rolling_mean_24, CAST(humidity_rolling_std_24 AS DOUBLE) AS humidity_rolling_std_24, CAST(humidity_rolling_max_24 AS DOUBLE) AS humidity_rolling_max_24, CAST(humidity_rolling_min_24 AS DOUBLE) AS humidity_rolling_min_24, CAST(wind_speed_rolling_mean_6 AS DOUBLE) AS wind_speed_rolling_mean_6, CAST(wind_speed_rolling_std_6 AS DOUBLE) AS wind_speed_rolling_std_6, CAST(wind_speed_rolling_max_6 AS DOUBLE) AS wind_speed_rolling_max_6, CAST(wind_speed_rolling_min_6 AS DOUBLE) AS wind_speed_rolling_min_6, CAST(wind_speed_rolling_mean_12 AS DOUBLE) AS wind_speed_rolling_mean_12, CAST(wind_speed_rolling_std_12 AS DOUBLE) AS wind_speed_rolling_std_12, CAST(wind_speed_rolling_max_12 AS DOUBLE) AS wind_speed_rolling_max_12, CAST(wind_speed_rolling_min_12 AS DOUBLE) AS wind_speed_rolling_min_12, CAST(wind_speed_rolling_mean_24 AS DOUBLE) AS wind_speed_rolling_mean_24, CAST(wind_speed_rolling_std_24 AS DOUBLE) AS wind_speed_rolling_std_24, CAST(wind_speed_rolling_max_24 AS DOUBLE) AS wind_speed_rolling_max_24, CAST(wind_speed_rolling_min_24 AS DOUBLE) AS wind_speed_rolling_min_24, CAST(pressure_rolling_mean_6 AS DOUBLE) AS pressure_rolling_mean_6, CAST(pressure_rolling_std_6 AS DOUBLE) AS pressure_rolling_std_6, CAST(pressure_rolling_max_6 AS DOUBLE) AS pressure_rolling_max_6, CAST(pressure_rolling_min_6 AS DOUBLE) AS pressure_rolling_min_6, CAST(pressure_rolling_mean_12 AS DOUBLE) AS pressure_rolling_mean_12, CAST(pressure_rolling_std_12 AS DOUBLE) AS pressure_rolling_std_12, CAST(pressure_rolling_max_12 AS DOUBLE) AS pressure_rolling_max_12, CAST(pressure_rolling_min_12 AS DOUBLE) AS pressure_rolling_min_12, CAST(pressure_rolling_mean_24 AS DOUBLE) AS pressure_rolling_mean_24, CAST(pressure_rolling_std_24 AS DOUBLE) AS pressure_rolling_std_24, CAST(pressure_rolling_max_24 AS DOUBLE) AS pressure_rolling_max_24, CAST(pressure_rolling_min_24 AS DOUBLE) AS pressure_rolling_min_24, CAST(aqi_change_rate AS DOUBLE) AS aqi_change_rate, CAST(heat_index AS DOUBLE) AS heat_index, CAST(pm_ratio AS DOUBLE) AS pm_ratio, CAST(aqi_category_0 AS DOUBLE) AS aqi_category_0, CAST(aqi_category_1 AS DOUBLE) AS aqi_category_1, CAST(aqi_category_2 AS DOUBLE) AS aqi_category_2, CAST(aqi_category_3 AS DOUBLE) AS aqi_category_3, CAST(aqi_category_4 AS DOUBLE) AS aqi_category_4, CAST(aqi_category_5 AS DOUBLE) AS aqi_category_5, CAST(target_aqi_24h AS DOUBLE) AS target_aqi_24h, CAST(target_aqi_48h AS DOUBLE) AS target_aqi_48h, CAST(target_aqi_72h AS DOUBLE) AS target_aqi_72h, CAST(target_aqi_3day_avg AS DOUBLE) AS target_aqi_3day_avg FROM features)
         ON aqi, pm25, pm10, temperature, humidity, pressure, wind_speed, hour, day, month, day_of_week, is_weekend, aqi_lag_1, aqi_lag_6, aqi_lag_12, aqi_lag_24, pm25_lag_1, pm25_lag_6, pm25_lag_12, pm25_lag_24, pm10_lag_1, pm10_lag_6, pm10_lag_12, pm10_lag_24, temperature_lag_1, temperature_lag_6, temperature_lag_12, temperature_lag_24, humidity_lag_1, humidity_lag_6, humidity_lag_12, humidity_lag_24, wind_speed_lag_1, wind_speed_lag_6, wind_speed_lag_12, wind_speed_lag_24, pressure_lag_1, pressure_lag_6, pressure_lag_12, pressure_lag_24, aqi_rolling_mean_6, aqi_rolling_std_6, aqi_rolling_max_6, aqi_rolling_min_6, aqi_rolling_mean_12, aqi_rolling_std_12, aqi_rolling_max_12, aqi_rolling_min_12, aqi_rolling_mean_24, aqi_rolling_std_24, aqi_rolling_max_24, aqi_rolling_min_24, pm25_rolling_mean_6, pm25_rolling_std_6, pm25_rolling_max_6, pm25_rolling_min_6, pm25_rolling_mean_12, pm25_rolling_std_12, pm25_rolling_max_12, pm25_rolling_min_12, pm25_rolling_mean_24, pm25_rolling_std_24, pm25_rolling_max_24, pm25_rolling_min_24, pm10_rolling_mean_6, pm10_rolling_std_6, pm10_rolling_max_6, pm10_rolling_min_6, pm10_rolling_mean_12, pm10_rolling_std_12, pm10_rolling_max_12, pm10_rolling_min_12, pm10_rolling_mean_24, pm10_rolling_std_24, pm10_rolling_max_24, pm10_rolling_min_24, temperature_rolling_mean_6, temperature_rolling_std_6, temperature_rolling_max_6, temperature_rolling_min_6, temperature_rolling_mean_12, temperature_rolling_std_12, temperature_rolling_max_12, temperature_rolling_min_12, temperature_rolling_mean_24, temperature_rolling_std_24, temperature_rolling_max_24, temperature_rolling_min_24, humidity_rolling_mean_6, humidity_rolling_std_6, humidity_rolling_max_6, humidity_rolling_min_6, humidity_rolling_mean_12, humidity_rolling_std_12, humidity_rolling_max_12, humidity_rolling_min_12, humidity_rolling_mean_24, humidity_rolling_std_24, humidity_rolling_max_24, humidity_rolling_min_24, wind_speed_rolling_mean_6, wind_speed_rolling_std_6, wind_speed_rolling_max_6, wind_speed_rolling_min_6, wind_speed_rolling_mean_12, wind_speed_rolling_std_12, wind_speed_rolling_max_12, wind_speed_rolling_min_12, wind_speed_rolling_mean_24, wind_speed_rolling_std_24, wind_speed_rolling_max_24, wind_speed_rolling_min_24, pressure_rolling_mean_6, pressure_rolling_std_6, pressure_rolling_max_6, pressure_rolling_min_6, pressure_rolling_mean_12, pressure_rolling_std_12, pressure_rolling_max_12, pressure_rolling_min_12, pressure_rolling_mean_24, pressure_rolling_std_24, pressure_rolling_max_24, pressure_rolling_min_24, aqi_change_rate, heat_index, pm_ratio, aqi_category_0, aqi_category_1, aqi_category_2, aqi_category_3, aqi_category_4, aqi_category_5, target_aqi_24h, target_aqi_48h, target_aqi_72h, target_aqi_3day_avg INTO NAME "column" VALUE value),
names AS (SELECT unnest(['aqi', 'pm25', 'pm10', 'temperature', 'humidity', 'pressure', 'wind_speed', 'hour', 'day', 'month', 'day_of_week', 'is_weekend', 'aqi_lag_1', 'aqi_lag_6', 'aqi_lag_12', 'aqi_lag_24', 'pm25_lag_1', 'pm25_lag_6', 'pm25_lag_12', 'pm25_lag_24', 'pm10_lag_1', 'pm10_lag_6', 'pm10_lag_12', 'pm10_lag_24', 'temperature_lag_1', 'temperature_lag_6', 'temperature_lag_12', 'temperature_lag_24', 'humidity_lag_1', 'humidity_lag_6', 'humidity_lag_12', 'humidity_lag_24', 'wind_speed_lag_1', 'wind_speed_lag_6', 'wind_speed_lag_12', 'wind_speed_lag_24', 'pressure_lag_1', 'pressure_lag_6', 'pressure_lag_12', 'pressure_lag_24', 'aqi_rolling_mean_6', 'aqi_rolling_std_6', 'aqi_rolling_max_6', 'aqi_rolling_min_6', 'aqi_rolling_mean_12', 'aqi_rolling_std_12', 'aqi_rolling_max_12', 'aqi_rolling_min_12', 'aqi_rolling_mean_24', 'aqi_rolling_std_24', 'aqi_rolling_max_24', 'aqi_rolling_min_24', 'pm25_rolling_mean_6', 'pm25_rolling_std_6', 'pm25_rolling_max_6', 'pm25_rolling_min_6', 'pm25_rolling_mean_12', 'pm25_rolling_std_12', 'pm25_rolling_max_12', 'pm25_rolling_min_12', 'pm25_rolling_mean_24', 'pm25_rolling_std_24', 'pm25_rolling_max_24', 'pm25_rolling_min_24', 'pm10_rolling_mean_6', 'pm10_rolling_std_6', 'pm10_rolling_max_6', 'pm10_rolling_min_6', 'pm10_rolling_mean_12', 'pm10_rolling_std_12', 'pm10_rolling_max_12', 'pm10_rolling_min_12', 'pm10_rolling_mean_24', 'pm10_rolling_std_24', 'pm10_rolling_max_24', 'pm10_rolling_min_24', 'temperature_rolling_mean_6', 'temperature_rolling_std_6', 'temperature_rolling_max_6', 'temperature_rolling_min_6', 'temperature_rolling_mean_12', 'temperature_rolling_std_12', 'temperature_rolling_max_12', 'temperature_rolling_min_12', 'temperature_rolling_mean_24', 'temperature_rolling_std_24', 'temperature_rolling_max_24', 'temperature_rolling_min_24', 'humidity_rolling_mean_6', 'humidity_rolling_std_6', 'humidity_rolling_max_6', 'humidity_rolling_min_6', 'humidity_rolling_mean_12', 'humidity_rolling_std_12', 'humidity_rolling_max_12', 'humidity_rolling_min_12', 'humidity_rolling_mean_24', 'humidity_rolling_std_24', 'humidity_rolling_max_24', 'humidity_rolling_min_24', 'wind_speed_rolling_mean_6', 'wind_speed_rolling_std_6', 'wind_speed_rolling_max_6', 'wind_speed_rolling_min_6', 'wind_speed_rolling_mean_12', 'wind_speed_rolling_std_12', 'wind_speed_rolling_max_12', 'wind_speed_rolling_min_12', 'wind_speed_rolling_mean_24', 'wind_speed_rolling_std_24', 'wind_speed_rolling_max_24', 'wind_speed_rolling_min_24', 'pressure_rolling_mean_6', 'pressure_rolling_std_6', 'pressure_rolling_max_6', 'pressure_rolling_min_6', 'pressure_rolling_mean_12', 'pressure_rolling_std_12', 'pressure_rolling_max_12', 'pressure_rolling_min_12', 'pressure_rolling_mean_24', 'pressure_rolling_std_24', 'pressure_rolling_max_24', 'pressure_rolling_min_24', 'aqi_change_rate', 'heat_index', 'pm_ratio', 'aqi_category_0', 'aqi_category_1', 'aqi_category_2', 'aqi_category_3', 'aqi_category_4', 'aqi_category_5', 'target_aqi_24h', 'target_aqi_48h', 'target_aqi_72h', 'target_aqi_3day_avg']) AS "column")
SELECT n."column", coalesce(s."count", 0) AS "count", s.mean, s.std, s."min", s.q25, s.q50, s.q75, s."max"
FROM names n LEFT JOIN (
  SELECT "column", count(value) AS "count", avg(value) AS mean, stddev_samp(value) AS std, min(value) AS "min",
         quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
         max(value) AS "max"
  FROM long GROUP BY "column") s ON n."column" = s."column"
