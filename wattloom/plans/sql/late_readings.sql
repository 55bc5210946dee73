SELECT arrival_seq, device, sensor_id, sensor_timestamp, sensor_energy_value,
       window_start + 60 AS window_end, watermark, watermark - window_start - 60 AS seconds_late
FROM {{watermarked_readings}}
WHERE watermark >= window_start + 60
