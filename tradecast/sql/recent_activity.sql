WITH v AS (SELECT u.id AS user_id, coalesce(u.role = 'admin', false) AS is_admin FROM app_users u),
k AS (
  SELECT v.user_id AS viewer_id, p.*,
         row_number() OVER (PARTITION BY v.user_id ORDER BY p.created_at DESC NULLS LAST, p.id DESC) AS rank
  FROM v JOIN demand_predictions p ON v.is_admin OR p.predicted_by = v.user_id),
nr AS (
  SELECT prediction_id, risk_level,
         row_number() OVER (PARTITION BY prediction_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
  FROM stock_recommendations)
SELECT viewer_id, CAST(rank AS INTEGER) AS rank, k.id AS prediction_id, target_date, predicted_demand,
       confidence_level, nr.risk_level, a.full_name AS author_name
FROM k LEFT JOIN nr ON nr.prediction_id = k.id AND nr.rn = 1
LEFT JOIN app_users a ON a.id = k.predicted_by
WHERE rank <= 5
