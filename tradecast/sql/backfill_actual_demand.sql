WITH a AS (
  SELECT greatest(CAST(max(greatest(created_at, updated_at)) AS DATE), max(sale_date)) + 1 AS as_of FROM sugar_sales),
p AS (SELECT d.* FROM demand_predictions d, a WHERE d.target_date < a.as_of),
j AS (
  SELECT p.id, p.predicted_demand,
         (SELECT coalesce(sum(s.quantity_kg), 0) FROM sugar_sales s
          WHERE s.sale_date = p.target_date
            AND (p.market_location IS NULL OR lower(trim(s.market_location)) = lower(trim(p.market_location)))
            AND (p.product_type IS NULL OR s.product_type = p.product_type)) AS actual
  FROM p)
SELECT id, CAST(actual AS DECIMAL(20,2)) AS actual_demand,
       CAST(CASE WHEN actual <> 0 THEN round(greatest(0, 100 * (1 - abs(predicted_demand - actual) / actual)), 2) END
            AS DECIMAL(5,2)) AS accuracy_score
FROM j
