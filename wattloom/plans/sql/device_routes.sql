SELECT device, 'persistent://public/default/' || device AS source_topic,
       source_topic || '_sink' AS sink_topic, source_topic || '_model_consume' AS model_topic,
       lower(device) || '_actualvalues' AS actuals_table,
       lower(device) || '_forecastedvalues' AS forecasts_table,
       count(*) OVER (PARTITION BY lower(device)) > 1 AS shares_tables,
       (SELECT count(*) FROM readings WHERE readings.device = devices.device) AS n_readings,
       (SELECT count(*) FROM actual_values WHERE actual_values.device = devices.device) AS n_actuals
FROM (SELECT device FROM readings UNION SELECT device FROM actual_values) devices
