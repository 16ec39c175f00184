WITH v AS (SELECT u.id AS user_id, u.role, coalesce(u.role = 'admin', false) AS is_admin FROM app_users u)
SELECT v.user_id, v.role,
       (SELECT count(*) FROM sugar_sales s WHERE v.is_admin OR s.recorded_by = v.user_id) AS sales_count,
       (SELECT count(*) FROM demand_predictions p WHERE v.is_admin OR p.predicted_by = v.user_id) AS prediction_count
FROM v
