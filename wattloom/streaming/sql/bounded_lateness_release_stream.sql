SELECT arrival_seq, device, window_start,
       sensor_id, sensor_energy_value, sensor_timestamp, message_creation_time
FROM {{watermarked_readings}}
WHERE final_watermark >= window_start + 70 AND (watermark IS NULL OR watermark < window_start + 70)
