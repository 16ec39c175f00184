WITH y AS (
  SELECT year(sale_date) AS year, sum(quantity_kg) AS total_sales,
         sum(round(quantity_kg * price_per_kg, 2)) AS total_revenue,
         CAST(sum(price_per_kg) AS DOUBLE) / count(price_per_kg) AS avg_price, count(*) AS record_count
  FROM sugar_sales GROUP BY 1),
mo AS (
  SELECT year(sale_date) AS year, month(sale_date) AS m, sum(quantity_kg) AS q
  FROM sugar_sales GROUP BY 1, 2),
pk AS (
  SELECT year, m, q, row_number() OVER (PARTITION BY year ORDER BY q DESC, m) AS rn FROM mo)
SELECT CAST(y.year AS INTEGER) AS year, CAST(total_sales AS DECIMAL(20,2)) AS total_sales,
       CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue, avg_price, record_count,
       strftime(make_date(y.year, pk.m, 1), '%b') AS peak_month, CAST(pk.q AS DECIMAL(20,2)) AS peak_qty,
       CASE WHEN lag(total_sales) OVER (ORDER BY y.year) <> 0 THEN
         100.0 * CAST(total_sales - lag(total_sales) OVER (ORDER BY y.year) AS DOUBLE)
         / CAST(lag(total_sales) OVER (ORDER BY y.year) AS DOUBLE) END AS yoy_sales_pct,
       CASE WHEN lag(total_revenue) OVER (ORDER BY y.year) <> 0 THEN
         100.0 * CAST(total_revenue - lag(total_revenue) OVER (ORDER BY y.year) AS DOUBLE)
         / CAST(lag(total_revenue) OVER (ORDER BY y.year) AS DOUBLE) END AS yoy_revenue_pct
FROM y JOIN pk ON pk.year = y.year AND pk.rn = 1
