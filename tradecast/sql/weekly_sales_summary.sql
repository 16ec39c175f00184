WITH w AS (
  SELECT market_location, CAST(date_trunc('week', sale_date) AS DATE) AS week, sum(quantity_kg) AS total_sales,
         count(*) AS record_count, CAST(sum(price_per_kg) AS DOUBLE) / count(price_per_kg) AS avg_price
  FROM sugar_sales GROUP BY ALL)
SELECT a.market_location, a.week, CAST(a.total_sales AS DECIMAL(20,2)) AS total_sales, a.record_count, a.avg_price,
       CASE WHEN b.total_sales <> 0 THEN 100.0 * CAST(a.total_sales - b.total_sales AS DOUBLE)
         / CAST(b.total_sales AS DOUBLE) END AS wow_pct
FROM w a LEFT JOIN w b ON b.market_location IS NOT DISTINCT FROM a.market_location
  AND b.week = a.week - INTERVAL 7 DAY
