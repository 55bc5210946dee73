WITH minutes AS (
    SELECT device, count(*) AS n_lines, 60 - count(DISTINCT sensor_timestamp)::INT AS gaps
    FROM {{good_lines}}
    WHERE layout = 'device'
    GROUP BY device, floor(sensor_timestamp / 60)
)
SELECT device, sum(n_lines)::BIGINT AS n_records, count(*) AS n_minutes,
       avg(gaps) AS avg_gaps, min(gaps) AS min_gaps, max(gaps) AS max_gaps
FROM minutes
GROUP BY device
