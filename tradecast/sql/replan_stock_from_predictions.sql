WITH j AS (
  SELECT r.id AS recommendation_id, r.prediction_id, p.predicted_demand AS d, p.confidence_level AS c,
         CASE WHEN r.current_stock > 0 THEN r.current_stock END AS s
  FROM stock_recommendations r JOIN demand_predictions p ON p.id = r.prediction_id),
k AS (
  SELECT *, 1.5 * d * ((100 - c) * 0.01) AS margin, round(1.15 * d, 2) AS rec FROM j),
g AS (SELECT *, rec - s AS gap FROM k),
r AS (
  SELECT *, CASE WHEN s IS NULL THEN 'u' WHEN gap > 0.20 * d THEN 'c' WHEN gap > 0 THEN 'm'
                 WHEN s > 1.30 * rec THEN 'o' ELSE 'a' END AS rule
  FROM g)
SELECT recommendation_id, prediction_id,
       CAST(round(greatest(0, d - margin), 2) AS DECIMAL(10,2)) AS lower_bound,
       CAST(round(d + margin, 2) AS DECIMAL(10,2)) AS upper_bound,
       CAST(rec AS DECIMAL(10,2)) AS recommended_stock,
       CASE rule WHEN 'c' THEN 'critical' WHEN 'm' THEN 'medium' ELSE 'low' END AS risk_level,
       rule = 'c' AS shortage_alert, rule = 'o' AS overstock_warning,
       CASE rule
         WHEN 'c' THEN 'URGENT: Order ' || format('{:,}', CAST(round(gap, 0) AS BIGINT)) || ' kg immediately.'
         WHEN 'm' THEN 'Consider ordering ' || format('{:,}', CAST(round(gap, 0) AS BIGINT)) || ' kg additional stock.'
         WHEN 'o' THEN 'Overstock warning: reduce next order.'
         ELSE 'Stock levels are adequate.' END AS action_required
FROM r
