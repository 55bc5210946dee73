WITH anchors AS (
    SELECT device, sensor_id, sensor_timestamp + INTERVAL 1 SECOND AS minute_start,
           sensor_energy_value AS anchor
    FROM {{last_actuals}}
)
SELECT second(sensor_timestamp)::INT + 1 AS horizon, count(*) AS n_pairs, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, avg(abs(anchor - actual)) AS naive_mae
FROM {{pairs}} JOIN anchors USING (device, sensor_id, minute_start)
GROUP BY horizon
