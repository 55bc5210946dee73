SELECT message_id, device,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN sensor_id IS NULL THEN 'no_sensor_id'
            ELSE 'no_timestamp' END AS reason,
       count(*) AS n_deliveries, payload
FROM {{decoded_messages}}
WHERE fault IS NOT NULL OR sensor_id IS NULL OR sensor_timestamp IS NULL
GROUP BY ALL
