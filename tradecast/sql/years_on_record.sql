SELECT CAST(year AS INTEGER) AS year, CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT year(sale_date) AS year FROM sugar_sales)
