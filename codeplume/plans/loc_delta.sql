-- Change of code lines from one history row to the next in date-text order (ties by code lines, nulls first).
WITH o AS (
  SELECT date, CAST(CountLineCode AS DOUBLE) AS CountLineCode,
         row_number() OVER (ORDER BY date ASC, CountLineCode ASC NULLS FIRST) AS seq
  FROM metric_history)
SELECT CAST(seq AS BIGINT) AS seq, date, CountLineCode,
       coalesce(CountLineCode - lag(CountLineCode) OVER (ORDER BY seq), 0e0) AS delta
FROM o
