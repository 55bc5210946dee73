WITH latest AS (
    SELECT device, sensor_id, list(sensor_energy_value ORDER BY row_no) AS watts,
           list(sensor_timestamp ORDER BY row_no) AS times
    FROM {{numbered_actuals}}
    WHERE n_rows >= 60 AND row_no > n_rows - 60
    GROUP BY device, sensor_id
), inputs AS (
    SELECT * FROM latest JOIN {{live_models}} USING (device, sensor_id) WHERE preference = 1
)
SELECT device, sensor_id, step, times[step] + INTERVAL 1 MINUTE AS sensor_timestamp, model_id,
       prediction AS sensor_energy_value_prediction
FROM {{recursive_predictions}}
