SELECT device, date_trunc('minute', make_timestamp(arrival_ms * 1000)) AS minute_start,
       count(*) AS n_readings,
       count(*) FILTER (sensor_id IS NULL OR sensor_timestamp IS NULL) AS n_unplaced,
       avg(arrival_ms - message_creation_time) AS mean_delay_ms,
       max(arrival_ms - message_creation_time) AS max_delay_ms
FROM readings
GROUP BY device, minute_start
HAVING epoch_ms(minute_start) + 70000 <= (SELECT max(arrival_ms) FROM readings)
