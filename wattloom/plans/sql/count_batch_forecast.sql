WITH batches AS (
    SELECT device, (send_no + 59) // 60 AS batch_no,
           list(sensor_energy_value ORDER BY send_no) AS watts,
           list(sensor_timestamp ORDER BY send_no) AS times
    FROM {{good_lines}}
    WHERE layout = 'batch'
    GROUP BY device, batch_no
    HAVING count(*) = 60
), models AS (
    SELECT *
    FROM {{usable_models}}
    WHERE bucket_name = 'batch' AND model_version = 'initial'
    QUALIFY row_number() OVER (PARTITION BY device ORDER BY sensor_id, preference) = 1
), inputs AS (
    SELECT * FROM batches JOIN models USING (device)
)
SELECT device, batch_no, step, make_timestamp((times[step] + 60) * 1000000) AS sensor_timestamp,
       model_id, prediction AS sensor_energy_value_prediction
FROM {{recursive_predictions}}
