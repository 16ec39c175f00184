WITH v AS (SELECT u.id AS user_id, coalesce(u.role = 'admin', false) AS is_admin FROM app_users u),
s AS (
  SELECT v.user_id, coalesce(sum(t.quantity_kg), 0) AS total_sales
  FROM v LEFT JOIN sugar_sales t ON v.is_admin OR t.recorded_by = v.user_id GROUP BY v.user_id),
p AS (
  SELECT v.user_id, p.predicted_demand,
         row_number() OVER (PARTITION BY v.user_id ORDER BY p.created_at DESC NULLS LAST, p.id DESC) AS rn
  FROM v JOIN demand_predictions p ON v.is_admin OR p.predicted_by = v.user_id),
r AS (
  SELECT v.user_id, r.recommended_stock, r.current_stock,
         row_number() OVER (PARTITION BY v.user_id ORDER BY r.created_at DESC NULLS LAST, r.id DESC) AS rn
  FROM v JOIN (SELECT r.*, d.predicted_by AS owner FROM stock_recommendations r
               LEFT JOIN demand_predictions d ON d.id = r.prediction_id) r
    ON v.is_admin OR r.owner = v.user_id),
b AS (
  SELECT s.user_id, CAST(s.total_sales AS DECIMAL(20,2)) AS total_sales,
         CAST(coalesce(p.predicted_demand, 0) AS DECIMAL(10,2)) AS predicted_demand,
         CAST(coalesce(r.recommended_stock, 0) AS DECIMAL(10,2)) AS recommended_stock,
         CAST(coalesce(r.current_stock, 0) AS DECIMAL(10,2)) AS current_stock
  FROM s LEFT JOIN p ON p.user_id = s.user_id AND p.rn = 1 LEFT JOIN r ON r.user_id = s.user_id AND r.rn = 1),
g AS (
  SELECT *, CASE WHEN recommended_stock = 0 THEN 1.0 ELSE CAST(recommended_stock AS DOUBLE) END AS m,
         current_stock > 0 AND current_stock < recommended_stock AS shortage
  FROM b)
SELECT user_id, total_sales, predicted_demand, recommended_stock, current_stock,
       current_stock < recommended_stock AS below_target,
       CASE WHEN shortage THEN CAST(round(recommended_stock - current_stock, 0) AS BIGINT) END AS shortage_gap,
       predicted_demand > 0 AS estimate_ready, NOT shortage AND NOT (predicted_demand > 0) AS all_clear,
       least(100.0, CAST(total_sales AS DOUBLE) * 100.0 / (10.0 * m)) AS sales_gauge,
       least(100.0, CAST(predicted_demand AS DOUBLE) * 100.0 / m) AS demand_gauge,
       least(100.0, CAST(current_stock AS DOUBLE) * 100.0 / m) AS stock_gauge
FROM g
