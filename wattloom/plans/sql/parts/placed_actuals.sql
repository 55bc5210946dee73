-- Actuals with a sensor and a time, and the start of their minute.
SELECT *, date_trunc('minute', sensor_timestamp) AS minute_start
FROM {{all_actuals}}
WHERE sensor_id IS NOT NULL AND sensor_timestamp IS NOT NULL
