SELECT message_id, 'persistent://public/default/' || device || '_model_consume' AS topic,
       'sensor_id' AS message_key,
       sensor_id, sensor_energy_value, sensor_timestamp, message_creation_time
FROM {{decoded_messages}}
WHERE fault IS NULL
