-- Forecasts with a sensor and a time, in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(sensor_timestamp)) AS sensor_timestamp)
FROM forecast_values
WHERE sensor_id IS NOT NULL AND sensor_timestamp IS NOT NULL
