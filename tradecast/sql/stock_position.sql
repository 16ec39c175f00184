SELECT id, CAST(recommended_stock - current_stock AS DECIMAL(11,2)) AS stock_gap,
       CASE WHEN current_stock IS NULL THEN NULL WHEN recommended_stock - current_stock > 0 THEN 'shortage'
            ELSE 'surplus' END AS position,
       CASE WHEN current_stock IS NOT NULL AND recommended_stock <> 0
            THEN least(100.0, CAST(current_stock AS DOUBLE) * 100.0 / CAST(recommended_stock AS DOUBLE)) END
         AS coverage_pct
FROM stock_recommendations
