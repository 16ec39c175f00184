-- Sales, markets and relative price of each supplier, all spellings of a name together.
WITH keyed AS (
  SELECT *, lower(trim(regexp_replace(strip_accents(lower(coalesce(supplier_name, ''))), '[\s\p{Z}]+', ' ', 'g'))) AS supplier_key,
         avg(CAST(price_per_kg AS DOUBLE)) OVER (PARTITION BY product_type, date_trunc('month', sale_date)) AS market_price
  FROM sugar_sales),
names AS (
  SELECT supplier_key, supplier_name FROM keyed WHERE supplier_name IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY supplier_key ORDER BY count(*) DESC, supplier_name) = 1)
SELECT k.supplier_key, any_value(n.supplier_name) AS supplier_name, count(*) AS record_count, sum(quantity_kg) AS total_sales,
       sum(round(quantity_kg * price_per_kg, 2)) AS total_revenue, count(DISTINCT lower(trim(market_location))) AS markets,
       100 * CAST(sum(round(quantity_kg * price_per_kg, 2)) AS DOUBLE)
         / nullif(sum(CAST(quantity_kg AS DOUBLE) * market_price), 0) AS price_index
FROM keyed k LEFT JOIN names n USING (supplier_key) GROUP BY 1
