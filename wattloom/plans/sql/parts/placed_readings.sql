-- Readings with a sensor and a time, and the start of their minute.
SELECT *, sensor_timestamp - (sensor_timestamp % 60 + 60) % 60 AS window_start
FROM readings
WHERE sensor_id IS NOT NULL AND sensor_timestamp IS NOT NULL
