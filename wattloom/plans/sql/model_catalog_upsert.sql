SELECT bucket_name, device, sensor_id, model_version, device || '/' || model_version AS model_path,
       model_id, uploaded_at, data_min, data_max, weights, intercept,
       count(*) OVER uploads AS n_uploads
FROM {{usable_models}}
WINDOW uploads AS (PARTITION BY bucket_name, device, sensor_id, model_version)
QUALIFY preference = min(preference) OVER uploads
