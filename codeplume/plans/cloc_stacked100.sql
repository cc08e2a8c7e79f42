-- Each language's code, comment and blank lines as shares of its own line total (0 total read as 1).
WITH g AS (
  SELECT language, sum(code) AS c, sum(comment) AS m, sum(blank) AS b
  FROM cloc_files WHERE language IS DISTINCT FROM 'SUM' GROUP BY language),
t AS (SELECT *, CAST(CASE WHEN c + m + b = 0 THEN 1 ELSE c + m + b END AS DOUBLE) AS tot FROM g)
SELECT language, 'code' AS type, c / tot AS ratio FROM t
UNION ALL SELECT language, 'comment', m / tot FROM t
UNION ALL SELECT language, 'blank', b / tot FROM t
