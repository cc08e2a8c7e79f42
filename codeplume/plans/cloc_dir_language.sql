-- Code lines per (top directory, language) plus one total row per top directory.
WITH k AS (
  SELECT language, code,
         regexp_replace(replace(replace(coalesce(filename, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS f
  FROM cloc_files WHERE language IS DISTINCT FROM 'SUM'),
d AS (SELECT CASE WHEN split_part(f, '/', 1) = '' THEN 'root' ELSE split_part(f, '/', 1) END AS dir1, language, code FROM k)
SELECT dir1, language, 'language' AS level, CAST(sum(code) AS BIGINT) AS code FROM d GROUP BY dir1, language
UNION ALL
SELECT dir1, NULL AS language, 'dir' AS level, CAST(sum(code) AS BIGINT) AS code FROM d GROUP BY dir1
