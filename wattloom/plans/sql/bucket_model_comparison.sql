WITH models AS (
    SELECT *
    FROM {{usable_models}}
    WHERE model_version = 'initial'
    QUALIFY preference = min(preference) OVER (PARTITION BY bucket_name, device, sensor_id)
), errors AS (
    SELECT device, sensor_id, bucket_name, model_id,
           list_transform(lags, lambda x: (x - data_min) / width) AS scaled,
           (intercept + list_dot_product(weights, scaled)) * width + data_min
               - sensor_energy_value AS error
    FROM {{numbered_actuals}} JOIN models USING (device, sensor_id)
    WHERE row_no > 60
)
SELECT device, sensor_id, bucket_name, model_id, count(*) AS n_predictions,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY device, sensor_id, bucket_name, model_id
