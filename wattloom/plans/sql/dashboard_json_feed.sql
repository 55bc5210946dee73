SELECT device, sensor_id,
       count(*) FILTER (series = 'forecast')::INT AS n_forecasts,
       count(*) FILTER (series = 'actual')::INT AS n_actuals,
       list(sensorvalue ORDER BY point_no DESC) AS feed_values,
       to_json(list(
           {sensorid: sensor_id::VARCHAR,
            sensorvalue: sensorvalue,
            sensordate: strftime(sensor_timestamp, '%Y-%m-%dT%H:%M:%S')}
           ORDER BY point_no DESC))::VARCHAR AS feed
FROM {{chart_points}}
GROUP BY device, sensor_id
