WITH d AS (
  SELECT lower(trim(market_location)) AS market_key, product_type, sale_date,
         CAST(sum(price_per_kg) AS DOUBLE) / count(price_per_kg) AS price
  FROM sugar_sales GROUP BY 1, 2, 3),
l AS (
  SELECT *, lag(sale_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
  FROM d WINDOW w AS (PARTITION BY market_key, product_type ORDER BY sale_date)),
c AS (SELECT *, CASE WHEN previous_price <> 0 THEN price / previous_price - 1 END AS change FROM l)
SELECT market_key, product_type, sale_date, previous_date, previous_price, price, change,
       CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction
FROM c WHERE abs(change) > 0.02
