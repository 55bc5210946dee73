WITH batches AS (
    SELECT *, (row_number() OVER (PARTITION BY device ORDER BY arrival_seq) + 59) // 60 AS batch_no
    FROM readings
)
SELECT device, batch_no, min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq,
       count(DISTINCT sensor_id) AS n_sensors, count(DISTINCT sensor_timestamp) AS n_seconds,
       max(sensor_timestamp) - min(sensor_timestamp) AS span_seconds,
       avg(sensor_energy_value) AS mean_value
FROM batches
GROUP BY device, batch_no
HAVING count(*) = 60
