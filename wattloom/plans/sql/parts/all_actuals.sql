-- The stored actuals with their times in UTC, whatever the zone of the session.
SELECT * REPLACE (make_timestamp(epoch_us(sensor_timestamp)) AS sensor_timestamp)
FROM actual_values
