WITH base AS (
  SELECT market_location, product_type, CAST(date_trunc('month', sale_date) AS DATE) AS month, season,
         quantity_kg, price_per_kg, round(quantity_kg * price_per_kg, 2) AS revenue
  FROM sugar_sales),
m AS (
  SELECT market_location, product_type, month, sum(quantity_kg) AS total_sales, sum(revenue) AS total_revenue,
         sum(price_per_kg) AS price_sum, count(*) AS record_count, max(quantity_kg) AS peak_sales,
         min(quantity_kg) AS low_sales
  FROM base GROUP BY ALL),
s AS (
  SELECT market_location, product_type, month, season,
         row_number() OVER (PARTITION BY market_location, product_type, month ORDER BY count(*) DESC, season) AS rn
  FROM base WHERE season IS NOT NULL GROUP BY market_location, product_type, month, season)
SELECT m.market_location, m.product_type, m.month, CAST(total_sales AS DECIMAL(20,2)) AS total_sales,
       CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue, CAST(price_sum AS DECIMAL(20,2)) AS price_sum,
       record_count, peak_sales, low_sales, coalesce(s.season, 'dry') AS season
FROM m LEFT JOIN s ON s.market_location IS NOT DISTINCT FROM m.market_location
  AND s.product_type IS NOT DISTINCT FROM m.product_type AND s.month = m.month AND s.rn = 1
