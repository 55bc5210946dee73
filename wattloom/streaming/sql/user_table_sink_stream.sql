SELECT * FROM {{readable_users}}
