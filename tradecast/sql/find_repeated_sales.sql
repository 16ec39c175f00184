WITH g AS (
  SELECT id, min(id) OVER w AS group_id, count(*) OVER w AS copies
  FROM sugar_sales
  WINDOW w AS (PARTITION BY sale_date, quantity_kg, price_per_kg, market_location, product_type, supplier_name,
                            season, is_holiday, recorded_by))
SELECT id, group_id, copies, id = group_id AS first FROM g WHERE copies >= 2
