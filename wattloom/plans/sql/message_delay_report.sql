WITH hours AS (
    SELECT device, date_trunc('hour', sensor_timestamp) AS hour_start, count(*) AS n_rows,
           count(message_delay) AS n_delays,
           list(message_delay ORDER BY message_delay) FILTER (message_delay IS NOT NULL) AS delays
    FROM {{all_actuals}}
    WHERE sensor_timestamp IS NOT NULL
    GROUP BY device, hour_start
)
SELECT device, hour_start, n_rows, n_delays, delays[1] AS min_delay, list_avg(delays) AS mean_delay,
       delays[ceil(n_delays * 0.5)::BIGINT] AS p50_delay,
       delays[ceil(n_delays * 0.95)::BIGINT] AS p95_delay, delays[-1] AS max_delay
FROM hours
