-- Actuals with a value, their place in the sensor's history and the 60 values before them.
SELECT *,
       row_number() OVER history AS row_no,
       count(*) OVER (PARTITION BY device, sensor_id) AS n_rows,
       list(sensor_energy_value) OVER (history ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS lags
FROM {{placed_actuals}}
WHERE sensor_energy_value IS NOT NULL
WINDOW history AS (PARTITION BY device, sensor_id ORDER BY sensor_timestamp, actual_id)
