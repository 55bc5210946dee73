SELECT arrival_seq, sensor_id, sensor_energy_value, sensor_timestamp
FROM {{placed_readings}}
WHERE sensor_energy_value IS NOT NULL
