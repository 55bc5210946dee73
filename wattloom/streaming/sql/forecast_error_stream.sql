SELECT actual_id, forecast_id, device, sensor_id, sensor_timestamp,
       sensor_energy_value AS actual, sensor_energy_value_prediction AS prediction,
       sensor_energy_value_prediction - sensor_energy_value AS error
FROM {{placed_actuals}} JOIN {{placed_forecasts}} USING (device, sensor_id, sensor_timestamp)
WHERE sensor_energy_value IS NOT NULL AND sensor_energy_value_prediction IS NOT NULL
