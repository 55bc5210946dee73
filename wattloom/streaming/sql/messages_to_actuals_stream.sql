WITH messages AS {{windowed_messages}}, closings AS (
    SELECT minutes.device, minutes.window_start, arg_min(arrival_ms, message_id) AS closed_ms
    FROM (SELECT DISTINCT device, window_start FROM messages) minutes
    JOIN messages
        ON messages.device = minutes.device AND sensor_timestamp >= minutes.window_start + 60
    GROUP BY ALL
), winners AS (
    SELECT *, closed_ms - message_creation_time AS delay
    FROM messages JOIN closings USING (device, window_start)
    WHERE status = 'released'
    QUALIFY message_id = max(message_id) OVER (PARTITION BY device, sensor_id, sensor_timestamp)
), grid AS (
    SELECT device, sensor_id, window_start + unnest(range(60)) AS sensor_timestamp,
           avg(sensor_energy_value) AS mean_value, avg(delay) AS mean_delay
    FROM winners
    GROUP BY device, sensor_id, window_start
)
SELECT device, sensor_id, make_timestamp(sensor_timestamp * 1000000) AS sensor_timestamp,
       coalesce(sensor_energy_value, mean_value) AS sensor_energy_value,
       coalesce(delay, mean_delay) AS message_delay
FROM grid LEFT JOIN winners USING (device, sensor_id, sensor_timestamp)
