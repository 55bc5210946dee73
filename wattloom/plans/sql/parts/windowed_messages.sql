-- Each usable sensor message once, as released, late or still waiting in an open window.
WITH usable AS (
    SELECT DISTINCT *, sensor_timestamp - (sensor_timestamp % 60 + 60) % 60 AS window_start
    FROM {{decoded_messages}}
    WHERE fault IS NULL AND sensor_id IS NOT NULL AND sensor_timestamp IS NOT NULL
)
SELECT *,
       CASE
           WHEN max(sensor_timestamp) OVER (PARTITION BY device ORDER BY message_id)
               >= window_start + 60 THEN 'late'
           WHEN max(sensor_timestamp) OVER (PARTITION BY device) < window_start + 60 THEN 'open'
           ELSE 'released'
       END AS status
FROM usable
