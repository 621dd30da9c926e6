SELECT station, fetched_at AS timestamp,
       TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract_string(body, '$.main.humidity') AS DOUBLE) AS humidity,
       TRY_CAST(json_extract_string(body, '$.main.pressure') AS DOUBLE) AS pressure,
       TRY_CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE) AS wind_speed
FROM weather_payloads
WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
