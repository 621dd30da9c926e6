SELECT run_id, station, timestamp, predicted_aqi_24h, predicted_aqi_48h, predicted_aqi_72h, model_used, model_timestamp,
       current_aqi,
       (coalesce(predicted_aqi_24h, 0) + coalesce(predicted_aqi_48h, 0) + coalesce(predicted_aqi_72h, 0))
         / nullif((predicted_aqi_24h IS NOT NULL)::INT + (predicted_aqi_48h IS NOT NULL)::INT + (predicted_aqi_72h IS NOT NULL)::INT, 0)
         AS predicted_aqi_3day_avg,
       CAST(row_number() OVER (PARTITION BY station ORDER BY timestamp DESC, run_id DESC,
         predicted_aqi_24h DESC NULLS LAST, predicted_aqi_48h DESC NULLS LAST, predicted_aqi_72h DESC NULLS LAST,
         model_used DESC NULLS LAST, model_timestamp DESC NULLS LAST, current_aqi DESC NULLS LAST) AS INTEGER) AS position
FROM (SELECT DISTINCT * FROM forecast_log)
QUALIFY position <= 100
