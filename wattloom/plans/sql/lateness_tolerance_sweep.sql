SELECT device, allowed_seconds, count(*) AS n_readings,
       count(*) FILTER (watermark >= window_start + 60 + allowed_seconds) AS n_late,
       n_late / n_readings AS late_share
FROM (SELECT *, unnest([0, 10, 60, 120, 180]) AS allowed_seconds FROM {{watermarked_readings}})
GROUP BY device, allowed_seconds
