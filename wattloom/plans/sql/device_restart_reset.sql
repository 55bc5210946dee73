WITH names AS (
    SELECT DISTINCT lower(device) AS table_name,
           lower(device) IN (SELECT lower(device) FROM readings) AS restarted
    FROM (SELECT device FROM readings
          UNION SELECT device FROM actual_values
          UNION SELECT device FROM forecast_values)
), actuals AS (
    SELECT table_name, sensor_energy_value
    FROM actual_values JOIN names ON lower(device) = table_name AND NOT restarted
    UNION ALL
    SELECT lower(device), sensor_energy_value FROM {{filled_seconds}}
)
SELECT table_name, restarted,
       (SELECT count(*) FROM actuals WHERE actuals.table_name = names.table_name) AS n_actuals,
       (SELECT count(*) FROM forecast_values
        WHERE lower(device) = table_name AND NOT restarted) AS n_forecasts,
       (SELECT sum(sensor_energy_value) FROM actuals
        WHERE actuals.table_name = names.table_name) AS value_sum
FROM names
