WITH v AS (SELECT u.id AS user_id, coalesce(u.role = 'admin', false) AS is_admin FROM app_users u),
r AS (
  SELECT v.user_id AS viewer_id, p.*,
         row_number() OVER (PARTITION BY v.user_id ORDER BY p.created_at DESC NULLS LAST, p.id DESC) AS rank
  FROM v JOIN demand_predictions p ON v.is_admin OR p.predicted_by = v.user_id)
SELECT viewer_id, CAST(rank AS INTEGER) AS rank, r.id AS prediction_id, target_date, predicted_demand,
       confidence_level, model_used, a.full_name AS author_name
FROM r LEFT JOIN app_users a ON a.id = r.predicted_by
WHERE rank <= 20
