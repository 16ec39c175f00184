WITH d AS (
  SELECT lower(trim(market_location)) AS market_key, product_type, sale_date,
         CAST(sum(quantity_kg) AS DOUBLE) AS qty
  FROM sugar_sales GROUP BY 1, 2, 3),
r AS (SELECT market_key, product_type, min(qty) AS lo, max(qty) AS hi FROM d GROUP BY 1, 2),
b AS (
  SELECT d.market_key, d.product_type,
         CASE WHEN r.hi = r.lo THEN 0 ELSE least(CAST(floor((qty - r.lo) / ((r.hi - r.lo) / 30.0)) AS INTEGER), 29) END
           AS bin
  FROM d JOIN r ON r.market_key IS NOT DISTINCT FROM d.market_key AND r.product_type IS NOT DISTINCT FROM d.product_type),
c AS (SELECT market_key, product_type, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT r.market_key, r.product_type, CAST(g.bin AS INTEGER) AS bin,
       r.lo + g.bin * ((r.hi - r.lo) / 30.0) AS lower, r.lo + (g.bin + 1) * ((r.hi - r.lo) / 30.0) AS upper,
       coalesce(c.n, 0) AS count
FROM r CROSS JOIN range(30) g(bin)
LEFT JOIN c ON c.market_key IS NOT DISTINCT FROM r.market_key AND c.product_type IS NOT DISTINCT FROM r.product_type AND c.bin = g.bin
