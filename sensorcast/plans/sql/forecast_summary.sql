WITH f AS (SELECT *, (coalesce(predicted_aqi_24h, 0) + coalesce(predicted_aqi_48h, 0) + coalesce(predicted_aqi_72h, 0))
         / nullif((predicted_aqi_24h IS NOT NULL)::INT + (predicted_aqi_48h IS NOT NULL)::INT + (predicted_aqi_72h IS NOT NULL)::INT, 0)
         AS average_aqi FROM (SELECT DISTINCT * FROM forecast_log)),
l AS (SELECT run_id, station, timestamp, 24 AS horizon_hours, 'Tomorrow (24h)' AS day, predicted_aqi_24h AS aqi, average_aqi, current_aqi, model_used, model_timestamp FROM f
      UNION ALL SELECT run_id, station, timestamp, 48, 'Day 2 (48h)', predicted_aqi_48h, average_aqi, current_aqi, model_used, model_timestamp FROM f
      UNION ALL SELECT run_id, station, timestamp, 72, 'Day 3 (72h)', predicted_aqi_72h, average_aqi, current_aqi, model_used, model_timestamp FROM f)
SELECT run_id, station, timestamp, horizon_hours, day, aqi,
       CASE WHEN aqi IS NULL THEN NULL WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
            WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi <= 200 THEN 'Unhealthy'
            WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category,
       average_aqi, current_aqi, model_used, model_timestamp
FROM l
