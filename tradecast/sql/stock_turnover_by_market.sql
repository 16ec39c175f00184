-- Monthly sales of each market beside the newest stock advice for its forecasts.
WITH advice AS (
  SELECT lower(trim(p.market_location)) AS market_key, p.product_type, p.target_date, r.recommended_stock
  FROM (SELECT * FROM stock_recommendations
        QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1) r
  JOIN demand_predictions p ON p.id = r.prediction_id
  WHERE p.market_location IS NOT NULL),
judged AS (
  SELECT a.*, target_date <= (SELECT max(sale_date) FROM sugar_sales) AS past,
         (SELECT coalesce(sum(quantity_kg), 0) FROM sugar_sales s
          WHERE lower(trim(s.market_location)) = a.market_key AND s.sale_date = a.target_date
            AND (a.product_type IS NULL OR s.product_type = a.product_type)) AS sold
  FROM advice a),
advised AS (
  SELECT market_key, date_trunc('month', target_date) AS month, count(*) AS recommendations,
         avg(CAST(recommended_stock AS DOUBLE)) AS avg_recommended,
         count(*) FILTER (past AND recommended_stock < sold) AS understocked,
         count(*) FILTER (past AND recommended_stock > 1.30 * sold) AS overstocked
  FROM judged GROUP BY 1, 2),
monthly AS (
  SELECT lower(trim(market_location)) AS market_key, date_trunc('month', sale_date) AS month, sum(quantity_kg) AS total
  FROM sugar_sales WHERE market_location IS NOT NULL GROUP BY 1, 2)
SELECT market_key, CAST(month AS DATE) AS month, coalesce(total, 0) AS total_sales, coalesce(recommendations, 0) AS recommendations,
       avg_recommended, coalesce(total, 0) / nullif(avg_recommended, 0) AS turnover,
       coalesce(understocked, 0) AS understocked, coalesce(overstocked, 0) AS overstocked
FROM monthly FULL JOIN advised USING (market_key, month)
