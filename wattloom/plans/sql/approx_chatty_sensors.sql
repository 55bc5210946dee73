SELECT device, sensor_id, count(*) AS approx_readings,
       (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM readings
WHERE sensor_id IS NOT NULL
GROUP BY device, sensor_id
QUALIFY approx_readings >= 0.01 * total_readings
