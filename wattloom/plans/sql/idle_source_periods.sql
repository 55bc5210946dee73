WITH arrivals AS (
    SELECT device, arrival_ms AS last_seen_ms,
           lead(arrival_ms) OVER (PARTITION BY device ORDER BY arrival_ms) AS resumed_ms,
           max(arrival_ms) OVER () AS end_ms
    FROM (SELECT DISTINCT device, arrival_ms FROM readings)
)
SELECT device, last_seen_ms, last_seen_ms + 60000 AS idle_from_ms, resumed_ms,
       coalesce(resumed_ms, end_ms) - last_seen_ms - 60000 AS idle_ms
FROM arrivals
WHERE coalesce(resumed_ms, end_ms) - last_seen_ms > 60000
