SELECT message_id, sensor_id, sensor_energy_value / 1000 AS sensor_energy_value,
       sensor_timestamp, message_creation_time
FROM {{decoded_messages}}
WHERE fault IS NULL AND sensor_energy_value IS NOT NULL
