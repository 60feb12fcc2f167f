SELECT * EXCLUDE (line_id) FROM typed_users
