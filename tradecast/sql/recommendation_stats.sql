WITH v AS (SELECT u.id AS user_id, coalesce(u.role = 'admin', false) AS is_admin FROM app_users u),
r AS (SELECT r.*, p.predicted_by AS owner FROM stock_recommendations r JOIN demand_predictions p ON p.id = r.prediction_id)
SELECT v.user_id,
       count(r.id) FILTER (WHERE NOT coalesce(r.is_acknowledged, false)) AS open_count,
       count(r.id) FILTER (WHERE NOT coalesce(r.is_acknowledged, false) AND r.risk_level = 'critical') AS open_critical,
       count(r.id) FILTER (WHERE coalesce(r.is_acknowledged, false)) AS acknowledged_count,
       coalesce(avg(CAST(r.recommended_stock AS DOUBLE)), 0.0) AS avg_recommended_stock
FROM v LEFT JOIN r ON v.is_admin OR r.owner = v.user_id
GROUP BY v.user_id
