SELECT message_id, 'Success' AS name, 100 AS age, salary FROM {{readable_users}}
