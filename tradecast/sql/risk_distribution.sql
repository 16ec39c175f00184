SELECT l.risk_level, count(r.id) AS count
FROM (VALUES ('low'), ('medium'), ('high'), ('critical')) l(risk_level)
LEFT JOIN stock_recommendations r ON r.risk_level = l.risk_level
GROUP BY l.risk_level
