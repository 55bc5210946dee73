-- The good lines of all three file layouts, numbered within their file.
WITH fields AS (
    SELECT 'device' AS layout, device, line_no,
           trim(split_part(line_text, ',', 1), ' ') AS id,
           trim(split_part(line_text, ',', 2), ' ') AS value_text,
           trim(split_part(line_text, ',', 3), ' ') AS time
    FROM device_csv_lines
    UNION ALL
    SELECT 'batch', device, line_no,
           trim(split_part(line_text, ',', 2), ' '),
           trim(split_part(line_text, ',', 3), ' '),
           trim(split_part(line_text, ',', 1), ' ') || '+00'
    FROM batch_csv_lines
    UNION ALL
    SELECT 'legacy', device, line_no, split_part(line_text, ' ', 1), split_part(line_text, ' ', 2),
           replace(split_part(line_text, ' ', 3), ':', '-') || ' '
               || split_part(line_text, ' ', 4)[:8] || '+00'
    FROM legacy_csv_lines
    WHERE regexp_full_match(split_part(line_text, ' ', 3), '\d+:\d+:\d+')
      AND regexp_full_match(split_part(line_text, ' ', 4), '.{8}''\d\d')
), typed AS (
    SELECT layout, device, line_no, value_text,
           try_cast(id AS BIGINT) AS sensor_id,
           try_cast(value_text AS DOUBLE) AS sensor_energy_value,
           epoch(try_strptime(time[:19], '%Y-%m-%d %H:%M:%S'))::BIGINT
               - 3600 * try_cast(time[20:] AS INT) AS sensor_timestamp
    FROM fields
    WHERE line_no <> 1
      AND regexp_full_match(id, '[+-]?\d+')
      AND regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND regexp_full_match(time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]([01]\d|2[0-3])')
      AND time NOT LIKE '0000%'
)
SELECT *,
       row_number() OVER (PARTITION BY layout, device ORDER BY line_no) AS send_no,
       count(*) OVER (PARTITION BY layout, device) AS n_good
FROM typed
WHERE sensor_id IS NOT NULL AND isfinite(sensor_energy_value) AND sensor_timestamp IS NOT NULL
