WITH d AS (
  SELECT lower(trim(market_location)) AS market_key, product_type, sale_date FROM sugar_sales GROUP BY 1, 2, 3),
p AS (
  SELECT *, row_number() OVER (PARTITION BY market_key, product_type ORDER BY sale_date) - 1 AS position,
         count(*) OVER (PARTITION BY market_key, product_type) AS n
  FROM d),
tr AS (
  SELECT market_key, product_type, position, count(*) OVER (PARTITION BY market_key, product_type) AS n
  FROM p WHERE position < floor(n * 0.8)),
f AS (
  SELECT tr.*, fold, n - (5 - fold) * (n // 6) AS start, n // 6 AS t
  FROM tr, range(5) r(fold) WHERE n // 6 > 0)
SELECT market_key, product_type, CAST(fold AS INTEGER) AS fold, CAST(position AS INTEGER) AS position,
       CASE WHEN position < start THEN 'train' ELSE 'validate' END AS role
FROM f WHERE position < start + t
