WITH minutes AS (
    SELECT device, sensor_id, minute_start,
           list(sensor_energy_value ORDER BY sensor_timestamp) AS watts
    FROM {{last_actuals}}
    GROUP BY device, sensor_id, minute_start
    HAVING count(*) = 60
), truths AS (
    SELECT device, sensor_id, minute_start - INTERVAL 1 MINUTE AS minute_start, watts AS truth
    FROM minutes
), inputs AS (
    SELECT *
    FROM minutes
    JOIN truths USING (device, sensor_id, minute_start)
    JOIN {{live_models}} USING (device, sensor_id)
    WHERE uploaded_at <= minute_start + INTERVAL 1 MINUTE
    QUALIFY preference = min(preference) OVER (PARTITION BY device, sensor_id, minute_start)
)
SELECT device, sensor_id, minute_start, model_id,
       avg(abs(prediction - truth[step])) AS mae,
       sqrt(avg((prediction - truth[step]) ** 2)) AS rmse,
       avg(abs(watts[60] - truth[step])) AS naive_mae
FROM {{recursive_predictions}}
GROUP BY device, sensor_id, minute_start, model_id
