WITH marked AS {{watermarked_readings}}, jumps AS (
    SELECT *, sensor_timestamp - arrival_ms // 1000 AS seconds_ahead
    FROM marked
    WHERE seconds_ahead >= 60 AND (watermark IS NULL OR sensor_timestamp > watermark)
)
SELECT arrival_seq, device, sensor_id, sensor_timestamp, seconds_ahead,
       (SELECT count(*) FROM marked
        WHERE marked.device = jumps.device AND marked.watermark = jumps.sensor_timestamp
          AND marked.watermark >= marked.window_start + 60) AS n_lost
FROM jumps
