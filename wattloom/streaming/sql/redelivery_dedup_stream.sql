SELECT DISTINCT message_id, device, arrival_ms, payload FROM sensor_messages
