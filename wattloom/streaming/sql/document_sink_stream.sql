SELECT message_id, list_sort(list_distinct(json_keys(object))) AS field_names,
       regexp_replace(object, '[\r\n]', ' ', 'g') AS document
FROM {{decoded_messages}}
WHERE object IS NOT NULL
