SELECT * FROM {{filled_seconds}}
