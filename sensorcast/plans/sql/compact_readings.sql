WITH air AS (
    SELECT 'air' AS feed, timestamp::DATE AS date, seq, station FROM air_readings
), weather AS (
    SELECT 'weather' AS feed, try_cast(trim(timestamp) AS TIMESTAMP)::DATE AS date, seq, station FROM weather_readings
)
SELECT feed, date, count(*) AS rows_read, count(DISTINCT seq) AS rows_kept, count(DISTINCT station) AS stations
FROM (SELECT * FROM air UNION ALL SELECT * FROM weather)
GROUP BY ALL
