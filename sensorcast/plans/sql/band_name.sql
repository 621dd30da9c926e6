SELECT station, seq, aqi,
       CASE WHEN aqi IS NULL THEN 'moderate' WHEN aqi <= 50 THEN 'good' WHEN aqi <= 100 THEN 'moderate'
            WHEN aqi <= 150 THEN 'unhealthy_sensitive' WHEN aqi <= 200 THEN 'unhealthy'
            WHEN aqi <= 300 THEN 'very_unhealthy' ELSE 'hazardous' END AS band_name
FROM (SELECT DISTINCT * FROM air_readings)
