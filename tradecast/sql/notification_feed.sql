WITH r AS (
  SELECT n.*, row_number() OVER (PARTITION BY n.user_id ORDER BY n.created_at DESC NULLS LAST, n.id DESC) AS rank
  FROM user_notifications n WHERE n.user_id IN (SELECT id FROM app_users)),
k AS (SELECT * FROM r WHERE rank <= 20)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id AS notification_id, title, message, type, is_read, created_at,
       count(*) FILTER (WHERE NOT coalesce(is_read, false)) OVER (PARTITION BY user_id) AS unread_in_feed
FROM k
