SELECT id, sale_date, supplier_name, market_location, product_type, season FROM sugar_sales
