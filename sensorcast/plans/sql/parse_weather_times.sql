SELECT station, seq, CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS timestamp, (CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END) IS NOT NULL AS valid,
       temperature, humidity, pressure, wind_speed, received_at
FROM (SELECT DISTINCT * FROM weather_readings)
