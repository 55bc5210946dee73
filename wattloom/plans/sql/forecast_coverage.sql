WITH measured AS (
    SELECT device, sensor_id, minute_start, count(*) AS n,
           count(*) > count(DISTINCT sensor_timestamp) AS repeated
    FROM {{placed_actuals}}
    WHERE sensor_energy_value IS NOT NULL
    GROUP BY ALL
), forecast AS (
    SELECT device, sensor_id, date_trunc('minute', sensor_timestamp) AS minute_start, count(*) AS n,
           count(*) > count(DISTINCT sensor_timestamp) AS repeated
    FROM {{placed_forecasts}}
    WHERE sensor_energy_value_prediction IS NOT NULL
    GROUP BY ALL
)
SELECT device, sensor_id, minute_start,
       coalesce(measured.n, 0) AS n_actuals, coalesce(forecast.n, 0) AS n_forecasts,
       CASE WHEN forecast.n IS NULL THEN 'no_forecast'
            WHEN measured.n IS NULL THEN 'no_actual'
            WHEN measured.repeated OR forecast.repeated THEN 'repeated'
            WHEN measured.n < 60 OR forecast.n < 60 THEN 'incomplete' END AS problem
FROM measured FULL JOIN forecast USING (device, sensor_id, minute_start)
WHERE problem IS NOT NULL
