-- The verdict on every sale, with the exact medians of its market and product.
WITH keyed AS (
  SELECT *, nullif(lower(trim(market_location)), '') AS market_key, nullif(lower(trim(product_type)), '') AS product_key,
         nullif(lower(trim(season)), '') AS season_key,
         lower(trim(regexp_replace(strip_accents(lower(coalesce(supplier_name, ''))), '[\s\p{Z}]+', ' ', 'g'))) AS supplier_key,
         CASE WHEN id > min(id) OVER (PARTITION BY sale_date, quantity_kg, price_per_kg, market_location, product_type,
                                      supplier_name, season, is_holiday, recorded_by) THEN 'repeat'
              WHEN quantity_kg > 0 AND price_per_kg > 0 THEN NULL ELSE 'empty' END AS early
  FROM sugar_sales),
typical AS (
  SELECT market_key, product_key, median(CAST(quantity_kg AS DOUBLE)) AS tq, median(CAST(price_per_kg AS DOUBLE)) AS tp
  FROM keyed WHERE early IS NULL GROUP BY ALL)
SELECT id, coalesce(early, CASE WHEN quantity_kg > 20 * tq OR quantity_kg * 20 < tq OR price_per_kg > 20 * tp OR price_per_kg * 20 < tp
                           THEN 'slip' ELSE 'clean' END) AS verdict,
       k.market_key, k.product_key, season_key, supplier_key, tq AS typical_quantity, tp AS typical_price
FROM keyed k LEFT JOIN typical t
  ON k.market_key IS NOT DISTINCT FROM t.market_key AND k.product_key IS NOT DISTINCT FROM t.product_key
