-- Every delivery of a sensor message with its fields, or with the fault that makes it unreadable.
WITH objects AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object
    FROM sensor_messages
), checked AS (
    SELECT *,
           CASE
               WHEN coalesce(trim(payload, E' \t\r\n'), '') = '' THEN 'empty'
               WHEN object IS NULL THEN 'not_object'
               WHEN json_type(object, 'sensor_energy_value')
                        NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                   OR list_bool_or(list_transform(
                       ['sensor_id', 'sensor_timestamp', 'message_creation_time'],
                       lambda name: json_type(object, name) <> 'NULL'
                           AND (json_type(object, name) NOT IN ('BIGINT', 'UBIGINT')
                                OR try_cast(object ->> name AS BIGINT) IS NULL)))
                   THEN 'bad_type'
           END AS fault
    FROM objects
)
SELECT *,
       try_cast(object ->> 'sensor_id' AS BIGINT) AS sensor_id,
       try_cast(object ->> 'sensor_energy_value' AS DOUBLE) AS sensor_energy_value,
       try_cast(object ->> 'sensor_timestamp' AS BIGINT) AS sensor_timestamp,
       try_cast(object ->> 'message_creation_time' AS BIGINT) AS message_creation_time
FROM checked
