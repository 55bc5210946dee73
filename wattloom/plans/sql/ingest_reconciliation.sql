WITH deliveries AS (
    SELECT device, count(*) AS n_delivered, count(DISTINCT message_id) AS n_messages
    FROM sensor_messages
    GROUP BY device
), fates AS (
    SELECT device, sensor_id, window_start,
           CASE WHEN status <> 'released' THEN status
                WHEN message_id < max(message_id) OVER (
                    PARTITION BY device, sensor_id, sensor_timestamp, status) THEN 'superseded'
                ELSE 'stored' END AS fate
    FROM {{windowed_messages}}
)
SELECT device, n_delivered, n_delivered - n_messages AS n_redelivered,
       n_messages - count(fate) AS n_rejected,
       count(*) FILTER (fate = 'late') AS n_late,
       count(*) FILTER (fate = 'open') AS n_pending,
       count(*) FILTER (fate = 'superseded') AS n_superseded,
       count(*) FILTER (fate = 'stored') AS n_stored,
       60 * count(DISTINCT (sensor_id, window_start)) FILTER (fate = 'stored')
           - n_stored AS n_filled
FROM deliveries LEFT JOIN fates USING (device)
GROUP BY device, n_delivered, n_messages
