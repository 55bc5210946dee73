SELECT arrival_seq, device, sensor_id,
       count(sensor_energy_value) OVER so_far AS running_count,
       coalesce(sum(sensor_energy_value) OVER so_far, 0) AS running_sum
FROM readings
WHERE sensor_id IS NOT NULL
WINDOW so_far AS (PARTITION BY device, sensor_id ORDER BY arrival_seq)
