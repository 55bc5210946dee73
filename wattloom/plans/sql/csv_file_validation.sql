WITH lines AS (
    SELECT 'device' AS layout, 'id,aprt_power,timestamp' AS header, * FROM device_csv_lines
    UNION ALL
    SELECT 'batch', 'sensor_timestamp,sensor_id,sensor_energy_value', * FROM batch_csv_lines
)
SELECT layout, device, count(*) AS n_lines,
       bool_or(line_no = 1 AND line_text IN (header, chr(65279) || header)) AS header_ok,
       count(send_no) AS n_good,
       count(*) FILTER (line_no <> 1 AND send_no IS NULL) AS n_bad,
       min(line_no) FILTER (line_no <> 1 AND send_no IS NULL) AS first_bad_line
FROM lines LEFT JOIN {{good_lines}} USING (layout, device, line_no)
GROUP BY layout, device
