-- Complete uploads, with the divisor of their scaler and a rank that is 1 for the most preferred.
SELECT * REPLACE (make_timestamp(epoch_us(uploaded_at)) AS uploaded_at),
       scaler.data_min AS data_min, scaler.data_max AS data_max,
       coalesce(nullif(scaler.data_max - scaler.data_min, 0), 1) AS width,
       row_number() OVER (
           PARTITION BY bucket_name, device, sensor_id
           ORDER BY model_version = 'initial', uploaded_at DESC, model_id DESC) AS preference
FROM model_store
WHERE scaler.data_min IS NOT NULL AND scaler.data_max IS NOT NULL AND intercept IS NOT NULL
  AND len(weights) = 60 AND list_count(weights) = 60
