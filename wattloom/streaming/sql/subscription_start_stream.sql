SELECT subscription, device, count(*) AS n_readings,
       min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq
FROM (SELECT 'earliest' AS subscription, * FROM readings
      UNION ALL
      SELECT 'latest', * FROM readings WHERE arrival_ms >= 1777507800000)
GROUP BY subscription, device
