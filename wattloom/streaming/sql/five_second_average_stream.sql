SELECT device, sensor_id, sensor_timestamp - (sensor_timestamp % 5 + 5) % 5 AS window_start,
       arg_min(sensor_timestamp, arrival_seq) AS first_timestamp, count(*) AS n_readings,
       avg(sensor_energy_value) AS mean_value
FROM readings
WHERE sensor_id IS NOT NULL AND sensor_timestamp IS NOT NULL AND sensor_energy_value IS NOT NULL
GROUP BY device, sensor_id, window_start
