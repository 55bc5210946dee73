SELECT device, line_no, send_no, sensor_id, sensor_energy_value, sensor_timestamp,
       1777464000000 + 1000 * send_no AS message_creation_time,
       to_json(struct_pack(
           sensor_id, sensor_energy_value, sensor_timestamp,
           message_creation_time := message_creation_time))::VARCHAR AS payload
FROM {{good_lines}}
WHERE layout = 'device'
