SELECT minutes.device, minutes.sensor_id, minute_start, model_id, model_version, data_min, data_max,
       date_sub('second', uploaded_at, minute_start + INTERVAL 1 MINUTE) AS age_seconds
FROM (SELECT DISTINCT device, sensor_id, minute_start FROM {{placed_actuals}}) minutes
LEFT JOIN {{live_models}} models
    ON models.device = minutes.device AND models.sensor_id = minutes.sensor_id
    AND uploaded_at <= minute_start + INTERVAL 1 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY minutes.device, minutes.sensor_id, minute_start ORDER BY preference) = 1
