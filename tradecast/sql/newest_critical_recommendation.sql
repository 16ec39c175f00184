WITH v AS (SELECT u.id AS user_id, coalesce(u.role = 'admin', false) AS is_admin FROM app_users u),
r AS (
  SELECT r.*, p.predicted_by AS owner
  FROM stock_recommendations r LEFT JOIN demand_predictions p ON p.id = r.prediction_id
  WHERE NOT coalesce(r.is_acknowledged, false) AND r.risk_level = 'critical'),
k AS (
  SELECT v.user_id, r.*, row_number() OVER (PARTITION BY v.user_id ORDER BY r.created_at DESC NULLS LAST, r.id DESC) AS rn
  FROM v JOIN r ON v.is_admin OR r.owner = v.user_id)
SELECT user_id, id AS recommendation_id, recommended_stock,
       CAST(coalesce(current_stock, 0) AS DECIMAL(10,2)) AS current_stock,
       CAST(abs(recommended_stock - coalesce(current_stock, 0)) AS DECIMAL(11,2)) AS gap
FROM k WHERE rn = 1
