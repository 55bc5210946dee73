-- The seconds that have both an actual and a forecast, each the last one stored.
WITH last_forecasts AS (
    SELECT *
    FROM {{placed_forecasts}}
    WHERE sensor_energy_value_prediction IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device, sensor_id, sensor_timestamp ORDER BY forecast_id DESC) = 1
)
SELECT device, sensor_id, sensor_timestamp, minute_start,
       sensor_energy_value AS actual, sensor_energy_value_prediction AS prediction,
       sensor_energy_value_prediction - sensor_energy_value AS error
FROM {{last_actuals}} JOIN last_forecasts USING (device, sensor_id, sensor_timestamp)
