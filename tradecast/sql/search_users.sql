SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank, id AS user_id,
       username, full_name, role, is_active
FROM app_users
