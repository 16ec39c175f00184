WITH d AS (
  SELECT lower(trim(market_location)) AS market_key, product_type, sale_date,
         CAST(sum(quantity_kg) AS DOUBLE) AS qty, CAST(sum(price_per_kg) AS DOUBLE) / count(price_per_kg) AS price
  FROM sugar_sales GROUP BY 1, 2, 3),
n AS (
  SELECT *, coalesce(lead(sale_date) OVER (PARTITION BY market_key, product_type ORDER BY sale_date) - 1,
                     DATE '2026-12-31') AS last_day
  FROM d WHERE sale_date <= DATE '2026-12-31')
SELECT market_key, product_type, CAST(g.day AS DATE) AS day, qty, price, CAST(g.day AS DATE) <> sale_date AS is_filled
FROM n, generate_series(CAST(sale_date AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY) g(day)
