SELECT device, count(*) AS n_messages, sum(strlen(payload))::BIGINT AS n_bytes,
       sum(length(payload))::BIGINT AS n_chars
FROM sensor_messages
WHERE payload IS NOT NULL
GROUP BY device
