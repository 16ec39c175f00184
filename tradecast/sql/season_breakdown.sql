WITH s(season, o) AS (VALUES ('dry', 0), ('wet', 1), ('harvest', 2), ('planting', 3)),
q AS (
  SELECT s.season, s.o, CAST(coalesce(sum(t.quantity_kg), 0) AS DECIMAL(20,2)) AS quantity
  FROM s LEFT JOIN sugar_sales t ON t.season = s.season GROUP BY s.season, s.o)
SELECT season, quantity,
       CAST(CASE WHEN sum(quantity) OVER () <> 0 THEN round(quantity * 100 / sum(quantity) OVER (), 0) END AS INTEGER)
         AS share_pct
FROM q
