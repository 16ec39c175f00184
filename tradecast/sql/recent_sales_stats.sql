WITH a AS (
  SELECT greatest(CAST(max(greatest(created_at, updated_at)) AS DATE), max(sale_date)) + 1 AS as_of FROM sugar_sales),
v AS (SELECT u.id AS user_id, coalesce(u.role = 'admin', false) AS is_admin FROM app_users u),
s AS (SELECT t.* FROM sugar_sales t, a WHERE t.sale_date >= a.as_of - 30)
SELECT v.user_id, CAST(coalesce(sum(s.quantity_kg), 0) AS DECIMAL(20,2)) AS total_qty,
       coalesce(CAST(sum(s.price_per_kg) AS DOUBLE) / nullif(count(s.price_per_kg), 0), 0.0) AS avg_price,
       count(s.id) AS record_count, max(s.sale_date) AS last_sale_date
FROM v LEFT JOIN s ON v.is_admin OR s.recorded_by = v.user_id
GROUP BY v.user_id
