WITH d AS (SELECT sale_date, sum(quantity_kg) AS q FROM sugar_sales GROUP BY 1),
r AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sale_date, q,
         row_number() OVER (PARTITION BY date_trunc('month', sale_date) ORDER BY q DESC, sale_date) AS hi,
         row_number() OVER (PARTITION BY date_trunc('month', sale_date) ORDER BY q ASC, sale_date) AS lo
  FROM d)
SELECT a.month, a.sale_date AS peak_demand_date, CAST(a.q AS DECIMAL(20,2)) AS peak_demand_qty,
       b.sale_date AS low_demand_date, CAST(b.q AS DECIMAL(20,2)) AS low_demand_qty
FROM r a JOIN r b ON a.month = b.month AND a.hi = 1 AND b.lo = 1
