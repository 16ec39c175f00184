WITH v AS (SELECT u.id AS user_id, coalesce(u.role = 'admin', false) AS is_admin FROM app_users u),
r AS (
  SELECT r.*, p.target_date, p.input_price, p.input_season, p.confidence_level, p.model_used,
         p.predicted_demand AS estimated_demand, p.predicted_by AS owner
  FROM stock_recommendations r JOIN demand_predictions p ON p.id = r.prediction_id),
k AS (
  SELECT v.user_id AS viewer_id, r.*,
         row_number() OVER (PARTITION BY v.user_id ORDER BY r.created_at DESC NULLS LAST, r.id DESC) AS rank
  FROM v JOIN r ON v.is_admin OR r.owner = v.user_id)
SELECT viewer_id, CAST(rank AS INTEGER) AS rank, id AS recommendation_id, risk_level, recommended_stock,
       current_stock, is_acknowledged, target_date, input_price, input_season, confidence_level, model_used,
       estimated_demand
FROM k WHERE rank <= 50
