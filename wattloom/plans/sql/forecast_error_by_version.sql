WITH attributed AS (
    SELECT *
    FROM {{pairs}} JOIN {{live_models}} USING (device, sensor_id)
    WHERE uploaded_at <= minute_start
    QUALIFY preference = min(preference) OVER (PARTITION BY device, sensor_id, sensor_timestamp)
)
SELECT device, sensor_id, model_version, count(*) AS n_pairs, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse,
       min(sensor_timestamp) AS first_timestamp, max(sensor_timestamp) AS last_timestamp
FROM attributed
GROUP BY device, sensor_id, model_version
