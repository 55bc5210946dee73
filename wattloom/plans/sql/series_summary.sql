SELECT device, sensor_id, count(*) AS n_readings, count(sensor_energy_value) AS n_values,
       min(sensor_energy_value) AS min_value, max(sensor_energy_value) AS max_value,
       avg(sensor_energy_value) AS mean_value
FROM readings
WHERE sensor_id IS NOT NULL
GROUP BY device, sensor_id
