-- Actual demand inside, below and above the forecast interval, by confidence level.
WITH due AS (
  SELECT * FROM demand_predictions WHERE target_date <= (SELECT max(sale_date) FROM sugar_sales)),
filled AS (
  SELECT due.*, (SELECT coalesce(sum(s.quantity_kg), 0) FROM sugar_sales s
                 WHERE s.sale_date = due.target_date
                   AND (due.market_location IS NULL OR lower(trim(s.market_location)) = lower(trim(due.market_location)))
                   AND (due.product_type IS NULL OR s.product_type = due.product_type)) AS actual
  FROM due),
placed AS (
  SELECT confidence_level, CASE WHEN lower_bound IS NULL OR upper_bound IS NULL THEN 'none' WHEN actual < lower_bound THEN 'below'
                                WHEN actual <= upper_bound THEN 'inside' ELSE 'above' END AS place
  FROM filled)
SELECT confidence_level, count(*) AS n, count(*) FILTER (place = 'none') AS no_interval, count(*) FILTER (place = 'inside') AS inside,
       count(*) FILTER (place = 'below') AS below, count(*) FILTER (place = 'above') AS above,
       100.0 * count(*) FILTER (place = 'inside') / nullif(count(*) FILTER (place <> 'none'), 0) AS hit_pct
FROM placed GROUP BY 1
