SELECT device, sensor_id, model_id, count(*) AS n_values,
       count(*) FILTER (sensor_energy_value < data_min) AS n_below,
       count(*) FILTER (sensor_energy_value > data_max) AS n_above,
       min((sensor_energy_value - data_min) / width) AS min_scaled,
       max((sensor_energy_value - data_min) / width) AS max_scaled
FROM readings JOIN {{live_models}} USING (device, sensor_id)
WHERE sensor_energy_value IS NOT NULL AND preference = 1
GROUP BY device, sensor_id, model_id
