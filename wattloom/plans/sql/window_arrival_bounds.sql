SELECT device, sensor_id, window_start, count(*) AS n_readings,
       first(sensor_timestamp ORDER BY arrival_seq) AS first_arrived,
       last(sensor_timestamp ORDER BY arrival_seq) AS last_arrived,
       min(sensor_timestamp) AS min_timestamp, max(sensor_timestamp) AS max_timestamp
FROM {{placed_readings}}
GROUP BY device, sensor_id, window_start
