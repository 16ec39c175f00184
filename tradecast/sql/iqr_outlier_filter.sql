WITH d AS (
  SELECT lower(trim(market_location)) AS market_key, product_type, sale_date,
         CAST(sum(quantity_kg) AS DOUBLE) AS qty
  FROM sugar_sales GROUP BY 1, 2, 3),
p AS (
  SELECT *, row_number() OVER (PARTITION BY market_key, product_type ORDER BY sale_date) - 1 AS position,
         count(*) OVER (PARTITION BY market_key, product_type) AS n
  FROM d),
tr AS (SELECT * FROM p WHERE position < floor(n * 0.8)),
b AS (
  SELECT market_key, product_type, quantile_cont(qty, 0.25) AS q1, quantile_cont(qty, 0.75) AS q3
  FROM tr GROUP BY 1, 2)
SELECT b.market_key, b.product_type, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE qty BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS kept,
       count(*) FILTER (WHERE NOT (qty BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS removed
FROM b JOIN tr ON tr.market_key IS NOT DISTINCT FROM b.market_key AND tr.product_type IS NOT DISTINCT FROM b.product_type
GROUP BY ALL
