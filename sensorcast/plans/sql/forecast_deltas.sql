WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM forecast_log)
           QUALIFY row_number() OVER (PARTITION BY station ORDER BY timestamp DESC, run_id DESC) = 1),
a AS (SELECT *, (coalesce(predicted_aqi_24h, 0) + coalesce(predicted_aqi_48h, 0) + coalesce(predicted_aqi_72h, 0))
         / nullif((predicted_aqi_24h IS NOT NULL)::INT + (predicted_aqi_48h IS NOT NULL)::INT + (predicted_aqi_72h IS NOT NULL)::INT, 0)
         AS average_aqi FROM l)
SELECT station, timestamp, current_aqi, average_aqi, average_aqi - current_aqi AS avg_delta, predicted_aqi_24h,
       predicted_aqi_24h - current_aqi AS delta_24h, replace(model_used, '_MultiOutput', '') AS model_name, model_timestamp
FROM a
