-- The deliveries of user messages whose name is text and whose numbers fit 32 bits.
WITH objects AS (
    SELECT message_id, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object
    FROM user_messages
)
SELECT message_id, object ->> 'name' AS name,
       coalesce(try_cast(object ->> 'age' AS INT), 0) AS age,
       coalesce(try_cast(object ->> 'salary' AS INT), 0) AS salary
FROM objects
WHERE object IS NOT NULL
  AND coalesce(json_type(object, 'name'), 'NULL') IN ('NULL', 'VARCHAR')
  AND list_bool_and(list_transform(
      ['age', 'salary'],
      lambda field: coalesce(json_type(object, field), 'NULL') = 'NULL'
          OR (json_type(object, field) IN ('BIGINT', 'UBIGINT')
              AND try_cast(object ->> field AS INT) IS NOT NULL)))
