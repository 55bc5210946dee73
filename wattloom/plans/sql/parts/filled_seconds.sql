-- Sixty seconds for every minute with a reading: the last arrival wins, and gaps get the mean.
WITH winners AS (
    SELECT *,
           max(arrival_ms) OVER (PARTITION BY device, sensor_id, window_start)
               - message_creation_time AS delay
    FROM {{placed_readings}}
    QUALIFY row_number() OVER (
        PARTITION BY device, sensor_id, sensor_timestamp ORDER BY arrival_seq DESC) = 1
), grid AS (
    SELECT device, sensor_id, window_start + unnest(range(60)) AS sensor_timestamp,
           avg(sensor_energy_value) AS mean_value, avg(delay) AS mean_delay
    FROM winners
    GROUP BY device, sensor_id, window_start
)
SELECT device, sensor_id, make_timestamp(sensor_timestamp * 1000000) AS sensor_timestamp,
       coalesce(sensor_energy_value, mean_value) AS sensor_energy_value,
       coalesce(delay, mean_delay) AS message_delay,
       sensor_energy_value IS NOT NULL AS is_observed
FROM grid LEFT JOIN winners USING (device, sensor_id, sensor_timestamp)
