WITH jumps AS (
    SELECT *,
           abs(sensor_energy_value - lag(sensor_energy_value) OVER (
               PARTITION BY device, sensor_id, window_start ORDER BY arrival_seq)) AS jump
    FROM {{placed_readings}}
    WHERE sensor_energy_value IS NOT NULL
)
SELECT device, sensor_id, window_start, count(*) AS n_readings,
       avg(sensor_energy_value) AS mean_value, max(jump) AS largest_jump
FROM jumps
GROUP BY device, sensor_id, window_start
