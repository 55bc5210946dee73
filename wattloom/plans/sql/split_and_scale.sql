WITH bounded AS (
    SELECT *,
           min(sensor_energy_value) FILTER (row_no <= n_rows // 2) OVER sensor AS data_min,
           max(sensor_energy_value) FILTER (row_no <= n_rows // 2) OVER sensor AS data_max
    FROM {{numbered_actuals}}
    WHERE n_rows > 1
    WINDOW sensor AS (PARTITION BY device, sensor_id)
)
SELECT actual_id, device, sensor_id, row_no,
       CASE WHEN row_no <= n_rows // 2 THEN 'train' ELSE 'test' END AS half, data_min, data_max,
       (sensor_energy_value - data_min)
           / coalesce(nullif(data_max - data_min, 0), 1) AS scaled_value
FROM bounded
