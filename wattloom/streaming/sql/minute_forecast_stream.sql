WITH winners AS (
    SELECT *
    FROM {{watermarked_readings}}
    WHERE final_watermark >= window_start + 60
      AND (watermark IS NULL OR watermark < window_start + 60)
    QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY device, sensor_id, sensor_timestamp)
), grid AS (
    SELECT device, sensor_id, window_start, window_start + unnest(range(60)) AS sensor_timestamp,
           avg(sensor_energy_value) AS mean_value
    FROM winners
    GROUP BY device, sensor_id, window_start
    HAVING mean_value IS NOT NULL
), minutes AS (
    SELECT device, sensor_id, make_timestamp((window_start + 60) * 1000000) AS minute_end,
           list(coalesce(sensor_energy_value, mean_value) ORDER BY sensor_timestamp) AS watts
    FROM grid LEFT JOIN winners USING (device, sensor_id, window_start, sensor_timestamp)
    GROUP BY device, sensor_id, window_start
), inputs AS (
    SELECT *
    FROM minutes JOIN {{live_models}} USING (device, sensor_id)
    WHERE uploaded_at <= minute_end
    QUALIFY preference = min(preference) OVER (PARTITION BY device, sensor_id, minute_end)
)
SELECT device, sensor_id, minute_end + to_seconds(step - 1) AS sensor_timestamp, model_id,
       prediction AS sensor_energy_value_prediction
FROM {{recursive_predictions}}
