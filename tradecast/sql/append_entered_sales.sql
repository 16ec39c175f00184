-- Entered sales with a status; ok ones as the ledger stores them.
WITH judged AS (
  SELECT *, CASE WHEN sale_date IS NULL THEN 'missing_date'
                 WHEN quantity_kg IS NULL OR quantity_kg <= 0 THEN 'bad_quantity' ELSE 'ok' END AS status
  FROM sale_entries)
SELECT entry_id, status,
  CASE WHEN status = 'ok' THEN sale_date END AS sale_date,
  CASE WHEN status = 'ok' THEN quantity_kg END AS quantity_kg,
  CASE WHEN status = 'ok' THEN coalesce(price_per_kg, 0) END AS price_per_kg,
  CASE WHEN status = 'ok' THEN coalesce(market_location, 'Soko Kuu Central Market') END AS market_location,
  CASE WHEN status = 'ok' THEN coalesce(product_type, 'brown') END AS product_type,
  CASE WHEN status = 'ok' THEN coalesce(supplier_name, '') END AS supplier_name,
  CASE WHEN status = 'ok' THEN coalesce(season, 'dry') END AS season,
  CASE WHEN status = 'ok' THEN coalesce(is_holiday, false) END AS is_holiday,
  CASE WHEN status = 'ok' THEN entered_by END AS recorded_by
FROM judged
