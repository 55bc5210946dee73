WITH compared AS (
    SELECT device,
           max(sensor_timestamp) OVER so_far - sensor_timestamp AS behind,
           sensor_timestamp < lag(sensor_timestamp) OVER so_far AS steps_back
    FROM {{good_lines}}
    WHERE layout = 'device'
    WINDOW so_far AS (PARTITION BY device ORDER BY line_no)
)
SELECT device, count(*) AS n_records, count(*) FILTER (behind > 0) AS n_behind,
       max(behind) AS max_seconds_behind, 1 + count(*) FILTER (steps_back) AS n_runs
FROM compared
GROUP BY device
