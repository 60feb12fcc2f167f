SELECT line_id, user_id, created_date, last_login FROM typed_users
