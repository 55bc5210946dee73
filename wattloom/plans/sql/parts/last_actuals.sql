-- The last stored value of each sensor and second.
SELECT *
FROM {{placed_actuals}}
WHERE sensor_energy_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device, sensor_id, sensor_timestamp ORDER BY actual_id DESC) = 1
