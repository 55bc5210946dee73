SELECT device, line_no, send_no, sensor_id, sensor_energy_value, sensor_timestamp,
       to_json(struct_pack(sensor_id, sensor_energy_value, sensor_timestamp))::VARCHAR AS payload
FROM {{good_lines}}
WHERE layout = 'batch'
