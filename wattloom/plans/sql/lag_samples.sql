SELECT actual_id, device, sensor_id, row_no - 60 AS sample_no, sensor_timestamp, lags,
       sensor_energy_value AS target
FROM {{numbered_actuals}}
WHERE row_no > 60
