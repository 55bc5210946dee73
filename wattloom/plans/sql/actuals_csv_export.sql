SELECT device, strftime(sensor_timestamp, '%Y-%m-%d %H:%M:%S') AS sensor_timestamp,
       sensor_id, sensor_energy_value
FROM {{all_actuals}}
