WITH a AS (
  SELECT greatest(CAST(max(greatest(created_at, updated_at)) AS DATE), max(sale_date)) + 1 AS as_of FROM sugar_sales),
v AS (SELECT u.id AS user_id, coalesce(u.role = 'admin', false) AS is_admin FROM app_users u),
s AS (SELECT t.* FROM sugar_sales t, a WHERE t.sale_date >= a.as_of - INTERVAL 12 MONTH)
SELECT v.user_id, strftime(s.sale_date, '%Y-%m') AS month, CAST(sum(s.quantity_kg) AS DECIMAL(20,2)) AS total_qty,
       CAST(sum(s.price_per_kg) AS DOUBLE) / count(s.price_per_kg) AS avg_price
FROM v JOIN s ON v.is_admin OR s.recorded_by = v.user_id
GROUP BY 1, 2
