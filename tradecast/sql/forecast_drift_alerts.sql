-- Months whose root mean squared error exceeds 1.25 times that of the six months before.
WITH due AS (
  SELECT * FROM demand_predictions WHERE target_date <= (SELECT max(sale_date) FROM sugar_sales)),
filled AS (
  SELECT due.*, (SELECT coalesce(sum(s.quantity_kg), 0) FROM sugar_sales s
                 WHERE s.sale_date = due.target_date
                   AND (due.market_location IS NULL OR lower(trim(s.market_location)) = lower(trim(due.market_location)))
                   AND (due.product_type IS NULL OR s.product_type = due.product_type)) AS actual
  FROM due),
errors AS (
  SELECT model_used, date_trunc('month', target_date) AS month, CAST(predicted_demand - actual AS DOUBLE) ^ 2 AS square FROM filled),
months AS (SELECT model_used, month, count(*) AS n, sqrt(avg(square)) AS rmse FROM errors GROUP BY 1, 2),
rated AS (
  SELECT m.*, (SELECT sqrt(avg(e.square)) FROM errors e WHERE e.model_used IS NOT DISTINCT FROM m.model_used
               AND e.month < m.month AND e.month >= m.month - INTERVAL 6 MONTH) AS trailing_rmse
  FROM months m)
SELECT model_used, CAST(month AS DATE) AS month, n, rmse, trailing_rmse FROM rated WHERE rmse > 1.25 * trailing_rmse
