-- Exact box statistics of mean cyclomatic complexity over entity file rows.
WITH t AS (
  SELECT regexp_extract(coalesce(AvgCyclomatic, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS tx
  FROM und_entities WHERE contains(Kind, 'File')),
v AS (SELECT coalesce(CASE WHEN isfinite(TRY_CAST(tx AS DOUBLE)) THEN TRY_CAST(tx AS DOUBLE) END, 0e0) AS x FROM t),
q AS (
  SELECT count(*) AS n, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3
  FROM v),
w AS (
  SELECT q.*,
         (SELECT min(x) FROM v WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lw,
         (SELECT max(x) FROM v WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS uw
  FROM q)
SELECT CAST(n AS BIGINT) AS n, mn AS min, q1, med AS median, q3, mx AS max,
       lw AS lower_whisker, uw AS upper_whisker,
       CAST((SELECT count(*) FROM v WHERE x < w.lw OR x > w.uw) AS BIGINT) AS outliers
FROM w
