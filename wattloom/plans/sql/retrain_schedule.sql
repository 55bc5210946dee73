WITH minutes AS (
    SELECT DISTINCT device, sensor_id, minute_start,
           hour(minute_start) = 0 AND minute(minute_start) % 10 = 9 AS is_trigger
    FROM {{placed_actuals}}
), marked AS (
    SELECT *,
           max(minute_start) FILTER (is_trigger) OVER (
               PARTITION BY device, sensor_id ORDER BY minute_start) AS last_trigger
    FROM minutes
)
SELECT device, sensor_id, minute_start, is_trigger,
       CASE WHEN is_trigger THEN
           ['first', 'second', 'third', 'fourth', 'fifth', 'sixth'][minute(minute_start) // 10 + 1]
               || '_batch'
       END AS slot_name,
       coalesce(strftime(last_trigger - INTERVAL 9 MINUTE, '%Y-%m-%d-%H-%M-00-')
                    || strftime(last_trigger, '%Y-%m-%d-%H-%M-59-model'),
                'initial') AS model_version
FROM marked
