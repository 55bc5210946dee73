WITH pauses AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY device ORDER BY arrival_ms) AS pause
    FROM {{placed_readings}}
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1000) OVER (PARTITION BY device ORDER BY arrival_ms) AS batch
    FROM pauses
), batches AS (
    SELECT *, min(window_start) OVER (PARTITION BY device, batch) AS first_minute FROM numbered
)
SELECT device, min(arrival_ms) AS first_ms, max(arrival_ms) AS last_ms, count(*) AS n_readings,
       count(DISTINCT sensor_id) AS n_sensors, first_minute,
       count(*) FILTER (window_start > first_minute) AS n_outside
FROM batches
GROUP BY device, batch, first_minute
