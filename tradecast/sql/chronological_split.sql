WITH d AS (
  SELECT lower(trim(market_location)) AS market_key, product_type, sale_date FROM sugar_sales GROUP BY 1, 2, 3),
p AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY market_key, product_type ORDER BY sale_date) - 1 AS INTEGER)
           AS position, count(*) OVER (PARTITION BY market_key, product_type) AS n
  FROM d)
SELECT market_key, product_type, sale_date, position,
       CASE WHEN position < floor(n * 0.8) THEN 'train' ELSE 'test' END AS part
FROM p
