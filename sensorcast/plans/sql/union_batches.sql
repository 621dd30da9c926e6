SELECT station, seq, timestamp, aqi, pm25, pm10, city, country, received_at FROM air_readings
UNION ALL
SELECT station, CAST(NULL AS BIGINT), fetched_at,
       TRY_CAST(json_extract_string(body, '$.data.aqi') AS DOUBLE),
       TRY_CAST(json_extract_string(body, '$.data.iaqi.pm25.v') AS DOUBLE),
       TRY_CAST(json_extract_string(body, '$.data.iaqi.pm10.v') AS DOUBLE),
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP)
FROM air_payloads
WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_extract_string(body, '$.status') = 'ok'
