SELECT device, sensor_id, sensor_timestamp, arrival_seq, sensor_energy_value,
       message_creation_time, count(*) OVER copies AS n_copies
FROM {{placed_readings}}
WINDOW copies AS (PARTITION BY device, sensor_id, sensor_timestamp)
QUALIFY arrival_seq = max(arrival_seq) OVER copies
