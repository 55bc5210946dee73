SELECT device, sensor_id, point_no, series,
       strftime(sensor_timestamp, '%Y-%m-%d %H:%M:%S') AS sensordate, sensorvalue
FROM {{chart_points}}
