SELECT * FROM {{usable_models}} WHERE bucket_name = 'missingtimestamp'
