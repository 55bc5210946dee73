SELECT device, profile_id,
       sensor_timestamp - min(sensor_timestamp) OVER (PARTITION BY device) AS offset_seconds,
       make_timestamp(sensor_timestamp * 1000000) || '+00' AS timestamp_text,
       watts AS aprt_power
FROM {{scaled_lines}}
WHERE layout = 'device'
QUALIFY line_no = max(line_no) OVER (PARTITION BY device, sensor_timestamp)
