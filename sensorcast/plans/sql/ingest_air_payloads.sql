SELECT station, fetched_at AS timestamp,
       TRY_CAST(json_extract_string(body, '$.data.aqi') AS DOUBLE) AS aqi,
       TRY_CAST(json_extract_string(body, '$.data.iaqi.pm25.v') AS DOUBLE) AS pm25,
       TRY_CAST(json_extract_string(body, '$.data.iaqi.pm10.v') AS DOUBLE) AS pm10,
       CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS country
FROM air_payloads
WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_extract_string(body, '$.status') = 'ok'
