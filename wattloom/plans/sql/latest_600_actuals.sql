WITH latest AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY device, sensor_id
               ORDER BY sensor_timestamp DESC, actual_id DESC) AS recency
    FROM {{placed_actuals}}
    QUALIFY recency <= 600
)
SELECT device, sensor_id,
       row_number() OVER (PARTITION BY device, sensor_id ORDER BY recency DESC)::INT AS row_no,
       actual_id, sensor_timestamp, sensor_energy_value, recency <= 60 AS in_last_60
FROM latest
