WITH marked AS (
    SELECT *,
           max(sensor_timestamp) OVER (PARTITION BY device ORDER BY arrival_seq)
               >= window_start + 60 AS is_late
    FROM {{placed_readings}}
    WHERE sensor_energy_value IS NOT NULL
), seconds AS (
    SELECT device, sensor_id, window_start, sensor_timestamp, is_late,
           arg_max(sensor_energy_value, arrival_seq) AS watts
    FROM marked
    GROUP BY ALL
), on_time AS (
    SELECT * FROM seconds WHERE NOT is_late
), fills AS (
    SELECT device, sensor_id, window_start, avg(watts) AS fill FROM on_time GROUP BY ALL
)
SELECT device, sensor_id, count(*) AS n_recovered,
       avg(abs(fill - watts)) AS mean_error, max(abs(fill - watts)) AS max_error
FROM seconds
ANTI JOIN on_time USING (device, sensor_id, sensor_timestamp)
JOIN fills USING (device, sensor_id, window_start)
GROUP BY device, sensor_id
