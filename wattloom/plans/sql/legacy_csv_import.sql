SELECT device, line_no, sensor_id, sensor_energy_value, sensor_timestamp
FROM {{good_lines}}
WHERE layout = 'legacy'
