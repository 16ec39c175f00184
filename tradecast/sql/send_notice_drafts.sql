-- Message drafts with a status; ok ones as unread notifications.
WITH judged AS (
  SELECT *, CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL) THEN 'unknown_user'
                 WHEN type IS NOT NULL AND lower(type) NOT IN ('info', 'warning', 'success', 'error') THEN 'bad_type'
                 ELSE 'ok' END AS status
  FROM notice_drafts)
SELECT draft_id, status,
  CASE WHEN status = 'ok' THEN user_id END AS user_id,
  CASE WHEN status = 'ok' THEN coalesce(title, '') END AS title,
  CASE WHEN status = 'ok' THEN coalesce(message, '') END AS message,
  CASE WHEN status = 'ok' THEN coalesce(lower(type), 'info') END AS type,
  CASE WHEN status = 'ok' THEN false END AS is_read,
  CASE WHEN status = 'ok' THEN submitted_at END AS created_at
FROM judged
