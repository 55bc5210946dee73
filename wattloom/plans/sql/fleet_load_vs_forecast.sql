WITH sensors AS (
    SELECT minute_start, avg(actual) AS actual, avg(prediction) AS prediction
    FROM {{pairs}}
    GROUP BY device, sensor_id, minute_start
)
SELECT minute_start, count(*) AS n_sensors, sum(actual) AS actual_watts,
       sum(prediction) AS forecast_watts
FROM sensors
GROUP BY minute_start
