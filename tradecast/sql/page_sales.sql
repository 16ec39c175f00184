WITH r AS (
  SELECT id, sale_date, row_number() OVER (ORDER BY sale_date DESC, id DESC) AS position, count(*) OVER () AS total
  FROM sugar_sales)
SELECT position, id, sale_date, total, CAST(ceil(total / 15.0) AS BIGINT) AS pages FROM r WHERE position <= 15
