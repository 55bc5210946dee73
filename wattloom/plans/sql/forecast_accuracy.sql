SELECT device, sensor_id, count(*) AS n_pairs, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error,
       100 * avg(abs(error) / abs(actual)) FILTER (actual <> 0) AS mape
FROM {{pairs}}
GROUP BY device, sensor_id
