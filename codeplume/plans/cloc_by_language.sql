-- Code lines per language and each language's share of all code lines.
WITH k AS (SELECT language, code FROM cloc_files WHERE language IS DISTINCT FROM 'SUM'),
g AS (SELECT language, CAST(coalesce(sum(code), 0) AS BIGINT) AS code FROM k GROUP BY language),
t AS (SELECT sum(code) AS total FROM k)
SELECT g.language, g.code, CASE WHEN t.total = 0 OR t.total IS NULL THEN 0e0 ELSE CAST(g.code AS DOUBLE) / t.total END AS share
FROM g, t
