SELECT * EXCLUDE (session_id) FROM (SELECT ${event:a} FROM kept_archive a)
