SELECT station, count(*) AS rows,
       sum((timestamp IS NULL)::INT + (aqi IS NULL)::INT + (pm25 IS NULL)::INT + (pm10 IS NULL)::INT
           + (city IS NULL)::INT + (country IS NULL)::INT) AS null_cells,
       100.0 * (1 - sum((timestamp IS NULL)::INT + (aqi IS NULL)::INT + (pm25 IS NULL)::INT + (pm10 IS NULL)::INT
           + (city IS NULL)::INT + (country IS NULL)::INT) / (6.0 * count(*))) AS completeness_pct
FROM (SELECT DISTINCT * FROM air_readings) GROUP BY station
