WITH needed AS (
    SELECT device, sensor_id, 'initial' AS model_version FROM {{placed_actuals}}
    UNION
    SELECT device, sensor_id,
           strftime(minute_start - INTERVAL 9 MINUTE, '%Y-%m-%d-%H-%M-00-')
               || strftime(minute_start, '%Y-%m-%d-%H-%M-59-model')
    FROM {{placed_actuals}}
    WHERE hour(minute_start) = 0 AND minute(minute_start) % 10 = 9
), uploads AS (
    SELECT * FROM model_store WHERE bucket_name = 'missingtimestamp'
)
SELECT DISTINCT device, sensor_id, model_version,
       CASE WHEN model_id IS NULL THEN 'absent' ELSE 'unusable' END AS reason
FROM needed
ANTI JOIN {{live_models}} USING (device, sensor_id, model_version)
LEFT JOIN uploads USING (device, sensor_id, model_version)
