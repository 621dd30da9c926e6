SELECT station, seq, aqi,
       CASE WHEN aqi IS NULL THEN NULL WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
            WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi <= 200 THEN 'Unhealthy'
            WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS label,
       CASE WHEN aqi IS NULL THEN NULL WHEN aqi <= 50 THEN '#00e400' WHEN aqi <= 100 THEN '#ffff00'
            WHEN aqi <= 150 THEN '#ff7e00' WHEN aqi <= 200 THEN '#ff0000'
            WHEN aqi <= 300 THEN '#8f3f97' ELSE '#7e0023' END AS color
FROM (SELECT DISTINCT * FROM air_readings)
