SELECT device, sensor_id, date_trunc('hour', sensor_timestamp) AS hour_start,
       count(*) AS n_seconds, sum(sensor_energy_value) / 3600 AS energy_wh,
       avg(sensor_energy_value) AS mean_watts, max(sensor_energy_value) AS peak_watts,
       first(sensor_timestamp ORDER BY sensor_energy_value DESC, sensor_timestamp) AS peak_at
FROM {{last_actuals}}
GROUP BY device, sensor_id, hour_start
