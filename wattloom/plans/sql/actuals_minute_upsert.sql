WITH stored AS (
    SELECT *
    FROM {{placed_actuals}}
    QUALIFY actual_id = max(actual_id) OVER (PARTITION BY device, sensor_id, sensor_timestamp)
)
SELECT device, sensor_id, sensor_timestamp,
       CASE WHEN is_observed IS NULL THEN stored.sensor_energy_value
            ELSE changes.sensor_energy_value END AS sensor_energy_value,
       CASE WHEN is_observed IS NULL THEN 'kept'
            WHEN actual_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM stored FULL JOIN {{filled_seconds}} changes USING (device, sensor_id, sensor_timestamp)
