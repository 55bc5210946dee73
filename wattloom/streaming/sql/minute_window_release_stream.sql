SELECT message_id, device, window_start,
       sensor_id, sensor_energy_value, sensor_timestamp, message_creation_time
FROM {{windowed_messages}}
WHERE status = 'released'
