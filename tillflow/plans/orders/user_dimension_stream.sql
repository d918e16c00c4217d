SELECT id, login_name, user_level, birthday, gender, seq FROM current_users
