WITH neighbours AS (
    SELECT *, lead(sensor_timestamp) OVER seconds AS next_second,
           lead(window_start) OVER seconds AS next_minute
    FROM (SELECT DISTINCT device, sensor_id, sensor_timestamp, window_start
          FROM {{placed_readings}})
    WINDOW seconds AS (PARTITION BY device, sensor_id ORDER BY sensor_timestamp)
)
SELECT device, sensor_id, sensor_timestamp + 1 AS gap_start, next_second - 1 AS gap_end,
       next_second - sensor_timestamp - 1 AS n_missing,
       CASE WHEN next_minute = window_start THEN n_missing
            ELSE (window_start + 59 - sensor_timestamp) + (next_second - next_minute)
       END AS n_fillable
FROM neighbours
WHERE next_second > sensor_timestamp + 1
