-- Code, comment and blank lines per language in long form.
WITH g AS (
  SELECT language, CAST(sum(code) AS BIGINT) AS code, CAST(sum(comment) AS BIGINT) AS comment, CAST(sum(blank) AS BIGINT) AS blank
  FROM cloc_files WHERE language IS DISTINCT FROM 'SUM' GROUP BY language)
SELECT language, 'code' AS type, code AS lines FROM g
UNION ALL SELECT language, 'comment', comment FROM g
UNION ALL SELECT language, 'blank', blank FROM g
