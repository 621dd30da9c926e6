WITH f AS (SELECT DISTINCT * FROM forecast_log),
g AS (SELECT *, (coalesce(predicted_aqi_24h, 0) + coalesce(predicted_aqi_48h, 0) + coalesce(predicted_aqi_72h, 0))
         / nullif((predicted_aqi_24h IS NOT NULL)::INT + (predicted_aqi_48h IS NOT NULL)::INT + (predicted_aqi_72h IS NOT NULL)::INT, 0)
         AS predicted_aqi_avg FROM f),
h AS (SELECT g.*, 1 AS rule_order, 'Day 1 (24h)' AS day, predicted_aqi_24h AS v FROM g
      UNION ALL SELECT g.*, 2, 'Day 2 (48h)', predicted_aqi_48h FROM g
      UNION ALL SELECT g.*, 3, 'Day 3 (72h)', predicted_aqi_72h FROM g),
lvl AS (SELECT run_id, station, timestamp, rule_order,
          CASE WHEN v > 200 THEN 'HAZARDOUS' WHEN v > 150 THEN 'UNHEALTHY' ELSE 'MODERATE' END AS level, day,
          day || ' predicted AQI (' || printf('%d', CAST(round_even(v, 0) AS BIGINT)) || ') indicates '
            || CASE WHEN v > 200 THEN 'hazardous' WHEN v > 150 THEN 'unhealthy' ELSE 'moderate' END || ' air quality' AS message,
          CASE WHEN v > 200 THEN 'Avoid outdoor activities, use air purifiers indoors'
               WHEN v > 150 THEN 'Limit outdoor activities, especially for sensitive individuals'
               ELSE 'Sensitive individuals should limit prolonged outdoor activities' END AS recommendation,
          predicted_aqi_24h, predicted_aqi_48h, predicted_aqi_72h, predicted_aqi_avg
        FROM h WHERE v > 100),
chg AS (SELECT run_id, station, timestamp, rule_order + 3 AS rule_order, 'CHANGE_ALERT' AS level, day,
          day || ' significant AQI change predicted: ' || printf('%d', CAST(round_even(current_aqi, 0) AS BIGINT)) || ' → '
            || printf('%d', CAST(round_even(v, 0) AS BIGINT)) AS message,
          'Monitor air quality closely' AS recommendation,
          predicted_aqi_24h, predicted_aqi_48h, predicted_aqi_72h, predicted_aqi_avg
        FROM h WHERE current_aqi IS NOT NULL AND current_aqi <> 0 AND abs(v - current_aqi) > 50),
trd AS (SELECT run_id, station, timestamp, 7 AS rule_order, 'TREND_ALERT' AS level, 'All Days' AS day,
          CASE WHEN predicted_aqi_72h > predicted_aqi_24h + 30 THEN 'Worsening' ELSE 'Improving' END
            || ' air quality trend: Day 1 (' || printf('%d', CAST(round_even(predicted_aqi_24h, 0) AS BIGINT))
            || ') → Day 3 (' || printf('%d', CAST(round_even(predicted_aqi_72h, 0) AS BIGINT)) || ')' AS message,
          CASE WHEN predicted_aqi_72h > predicted_aqi_24h + 30 THEN 'Prepare for deteriorating air quality conditions'
               ELSE 'Air quality conditions expected to improve' END AS recommendation,
          predicted_aqi_24h, predicted_aqi_48h, predicted_aqi_72h, predicted_aqi_avg
        FROM g WHERE predicted_aqi_72h > predicted_aqi_24h + 30 OR predicted_aqi_24h > predicted_aqi_72h + 30),
alerts AS (SELECT * FROM lvl UNION ALL SELECT * FROM chg UNION ALL SELECT * FROM trd),
feed AS (SELECT *, CASE level WHEN 'HAZARDOUS' THEN 'error' WHEN 'MODERATE' THEN 'info' ELSE 'warning' END AS severity FROM alerts) SELECT * FROM feed
