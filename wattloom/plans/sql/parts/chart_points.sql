-- Each sensor's ten latest actuals and ten latest forecasts, numbered from left to right.
WITH points AS (
    SELECT device, sensor_id, sensor_timestamp, 'actual' AS series, actual_id AS id,
           sensor_energy_value AS sensorvalue
    FROM {{placed_actuals}}
    UNION ALL
    SELECT device, sensor_id, sensor_timestamp, 'forecast', forecast_id,
           sensor_energy_value_prediction
    FROM {{placed_forecasts}}
), latest AS (
    SELECT *
    FROM points
    QUALIFY row_number() OVER (
        PARTITION BY device, sensor_id, series ORDER BY sensor_timestamp DESC, id DESC) <= 10
)
SELECT *,
       row_number() OVER (
           PARTITION BY device, sensor_id ORDER BY series, sensor_timestamp, id)::INT AS point_no
FROM latest
