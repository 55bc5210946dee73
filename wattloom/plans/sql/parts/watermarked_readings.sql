-- Placed readings with the greatest time of their device before them, and overall.
SELECT *,
       max(sensor_timestamp) OVER (
           PARTITION BY device ORDER BY arrival_seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
       max(sensor_timestamp) OVER (PARTITION BY device) AS final_watermark
FROM {{placed_readings}}
