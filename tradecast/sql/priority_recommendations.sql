WITH v AS (SELECT u.id AS user_id, coalesce(u.role = 'admin', false) AS is_admin FROM app_users u),
r AS (
  SELECT r.*, p.predicted_by AS owner,
         CASE r.risk_level WHEN 'critical' THEN 0 WHEN 'high' THEN 1 WHEN 'medium' THEN 2 WHEN 'low' THEN 3 ELSE 4 END
           AS risk_rank
  FROM stock_recommendations r LEFT JOIN demand_predictions p ON p.id = r.prediction_id
  WHERE NOT coalesce(r.is_acknowledged, false)),
k AS (
  SELECT v.user_id, r.id AS recommendation_id, r.risk_level, r.recommended_stock,
         row_number() OVER (PARTITION BY v.user_id ORDER BY r.risk_rank, r.created_at DESC NULLS LAST, r.id DESC) AS rank
  FROM v JOIN r ON v.is_admin OR r.owner = v.user_id)
SELECT user_id, CAST(rank AS INTEGER) AS rank, recommendation_id, risk_level, recommended_stock FROM k WHERE rank <= 3
