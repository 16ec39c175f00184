SELECT id, CASE WHEN predicted_demand >= 140 THEN 'Increase stock' WHEN predicted_demand >= 90 THEN 'Maintain stock'
                WHEN predicted_demand IS NOT NULL THEN 'Reduce stock' END AS band
FROM demand_predictions
