SELECT DISTINCT message_id,
       CASE WHEN json_type(object, 'recordId') <> 'NULL' THEN 'with_record_id'
            WHEN message_creation_time IS NOT NULL THEN 'with_creation_time'
            ELSE 'three_fields' END AS source_schema,
       sensor_energy_value, sensor_id, sensor_timestamp
FROM {{decoded_messages}}
WHERE fault IS NULL
  AND sensor_energy_value IS NOT NULL AND sensor_id IS NOT NULL AND sensor_timestamp IS NOT NULL
