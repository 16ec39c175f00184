-- Shortages and surpluses laid end to end, largest first; what overlaps is moved.
WITH latest AS (
  SELECT p.product_type, lower(trim(p.market_location)) AS market, r.recommended_stock - r.current_stock AS gap
  FROM stock_recommendations r JOIN demand_predictions p ON p.id = r.prediction_id
  WHERE r.current_stock > 0 AND p.market_location IS NOT NULL AND p.product_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.product_type, market ORDER BY r.created_at DESC NULLS LAST, r.id DESC) = 1),
line AS (
  SELECT *, abs(gap) AS kg, sum(abs(gap)) OVER (PARTITION BY product_type, gap > 0 ORDER BY abs(gap) DESC, market
                                                ROWS UNBOUNDED PRECEDING) AS upto
  FROM latest WHERE gap <> 0),
given AS (
  SELECT product_type, market, kg, upto FROM line WHERE gap < 0
  UNION ALL
  SELECT product_type, NULL, 1e12::DECIMAL(20, 2), coalesce(max(upto) FILTER (gap < 0), 0) + 1e12::DECIMAL(20, 2) FROM line GROUP BY 1)
SELECT s.product_type, g.market AS from_market, s.market AS to_market,
       least(s.upto, g.upto) - greatest(s.upto - s.kg, g.upto - g.kg) AS kg
FROM line s JOIN given g ON s.product_type = g.product_type AND s.gap > 0
 AND least(s.upto, g.upto) > greatest(s.upto - s.kg, g.upto - g.kg)
