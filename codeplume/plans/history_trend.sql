-- History metrics in long form, one row per row and non-null metric, in date-text order.
SELECT date, metric, value FROM (
  SELECT date, 'CountLineCode' AS metric, CAST(CountLineCode AS DOUBLE) AS value FROM metric_history
  UNION ALL SELECT date, 'AvgCyclomatic', CAST(AvgCyclomatic AS DOUBLE) FROM metric_history
  UNION ALL SELECT date, 'PmdCloneRatio', CAST(PmdCloneRatio AS DOUBLE) FROM metric_history)
WHERE value IS NOT NULL
ORDER BY date, metric
