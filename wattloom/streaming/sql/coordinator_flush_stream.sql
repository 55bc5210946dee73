WITH pauses AS (
    SELECT *,
           arrival_ms - lag(arrival_ms) OVER (
               PARTITION BY device, sensor_id ORDER BY arrival_ms) AS pause
    FROM {{placed_readings}}
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1000) OVER (
               PARTITION BY device, sensor_id ORDER BY arrival_ms) AS flush_no
    FROM pauses
), winners AS (
    SELECT *, max(arrival_ms) OVER flush AS flush_ms, flush_ms - message_creation_time AS delay
    FROM numbered
    WINDOW flush AS (PARTITION BY device, sensor_id, flush_no)
    QUALIFY window_start = min(window_start) OVER flush
        AND arrival_seq = max(arrival_seq) OVER (
            PARTITION BY device, sensor_id, flush_no, sensor_timestamp)
), grid AS (
    SELECT device, sensor_id, flush_ms, window_start + unnest(range(60)) AS sensor_timestamp,
           avg(sensor_energy_value) AS mean_value, avg(delay) AS mean_delay
    FROM winners
    GROUP BY device, sensor_id, flush_ms, window_start
)
SELECT device, sensor_id, flush_ms, make_timestamp(sensor_timestamp * 1000000) AS sensor_timestamp,
       coalesce(sensor_energy_value, mean_value) AS sensor_energy_value,
       coalesce(delay, mean_delay) AS message_delay
FROM grid LEFT JOIN winners USING (device, sensor_id, flush_ms, sensor_timestamp)
