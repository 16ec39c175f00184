WITH base AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, season, quantity_kg, price_per_kg,
         round(quantity_kg * price_per_kg, 2) AS revenue
  FROM sugar_sales
  WHERE year(sale_date) = (SELECT year(greatest(CAST(max(greatest(created_at, updated_at)) AS DATE), max(sale_date)) + 1) FROM sugar_sales)),
m AS (
  SELECT month, sum(quantity_kg) AS total_sales, sum(revenue) AS total_revenue,
         CAST(sum(price_per_kg) AS DOUBLE) / count(price_per_kg) AS avg_price,
         max(quantity_kg) AS peak_sales, min(quantity_kg) AS low_sales, count(*) AS record_count
  FROM base GROUP BY month),
s AS (
  SELECT month, season, row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, season) AS rn
  FROM base WHERE season IS NOT NULL GROUP BY month, season)
SELECT strftime(m.month, '%Y-%m') AS period, strftime(m.month, '%b %Y') AS label,
       CAST(total_sales AS DECIMAL(20,2)) AS total_sales, CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue,
       avg_price, peak_sales, low_sales, record_count, coalesce(s.season, 'dry') AS season,
       coalesce(max(total_sales) OVER () > 0 AND total_sales = max(total_sales) OVER (), false) AS peak
FROM m LEFT JOIN s ON s.month = m.month AND s.rn = 1
