SELECT message_id, 'persistent://public/default/' || device AS topic, payload FROM sensor_messages
