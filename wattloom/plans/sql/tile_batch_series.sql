WITH base AS (
    SELECT * FROM {{scaled_lines}} WHERE layout = 'batch'
), points AS (
    SELECT device, profile_id, point % n_good + 1 AS send_no,
           make_timestamp((sensor_timestamp + point) * 1000000) AS time
    FROM (SELECT *, unnest(range(2400)) AS point FROM base WHERE send_no = 1)
)
SELECT device, profile_id, n_good AS n_base, count(*) AS n_points,
       min(time) AS first_timestamp, max(time) AS last_timestamp,
       min(watts) AS min_value, max(watts) AS max_value, avg(watts) AS mean_value
FROM points JOIN base USING (device, profile_id, send_no)
GROUP BY device, profile_id, n_good
