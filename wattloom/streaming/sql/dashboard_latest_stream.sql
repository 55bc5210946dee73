SELECT device, sensor_id,
       dense_rank() OVER (
           PARTITION BY device, sensor_id ORDER BY sensor_timestamp DESC)::INT AS recency,
       sensor_timestamp, arrival_seq, sensor_energy_value
FROM {{placed_readings}}
QUALIFY recency <= 10
    AND arrival_seq = max(arrival_seq) OVER (PARTITION BY device, sensor_id, sensor_timestamp)
