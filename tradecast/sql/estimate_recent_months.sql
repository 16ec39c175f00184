-- Months raised by the growth that older months had from the same age on.
WITH until AS (SELECT date_trunc('month', max(created_at) AT TIME ZONE 'UTC') AS as_of FROM sugar_sales),
cells AS (
  SELECT date_trunc('month', sale_date) AS month, datediff('month', sale_date, as_of) - 1 AS age,
         greatest(datediff('month', sale_date, coalesce(created_at AT TIME ZONE 'UTC', sale_date)), 0) AS delay, quantity_kg AS kg
  FROM sugar_sales, until WHERE sale_date < as_of AND coalesce(created_at AT TIME ZONE 'UTC', sale_date) < as_of),
monthly AS (SELECT month, age, sum(kg) AS recorded FROM cells GROUP BY ALL),
growth AS (
  SELECT k, coalesce(CAST(sum(kg) FILTER (delay <= k + 1) AS DOUBLE) / nullif(sum(kg) FILTER (delay <= k), 0), 1) AS g
  FROM range(0, (SELECT max(age) FROM monthly)) r(k) JOIN (SELECT age, delay, sum(kg) AS kg FROM cells GROUP BY ALL) ON age > k
  GROUP BY k)
SELECT CAST(month AS DATE) AS month, age, recorded, coalesce(product(g), 1) AS factor, recorded * coalesce(product(g), 1) AS estimated
FROM monthly LEFT JOIN growth ON k >= age GROUP BY month, age, recorded
