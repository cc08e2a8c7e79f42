-- Per file known to any source: which sources have it, and the largest code line count of each.
WITH e AS (
  SELECT regexp_replace(replace(replace(coalesce(File, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS f,
         regexp_extract(coalesce(CountLineCode, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t
  FROM und_entities WHERE contains(Kind, 'File')),
ef AS (SELECT f, max(coalesce(CASE WHEN isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END, 0e0)) AS entity_code FROM e GROUP BY f),
lf AS (
  SELECT regexp_replace(replace(replace(coalesce(filename, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS f, max(code) AS counted_code
  FROM cloc_files WHERE language IS DISTINCT FROM 'SUM' GROUP BY 1),
p AS (SELECT path FROM cpd_files UNION ALL SELECT o.path FROM cpd_duplications d, unnest(d.file) AS u(o)),
rf AS (SELECT DISTINCT regexp_replace(replace(replace(coalesce(path, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS f FROM p),
a AS (SELECT f FROM ef UNION SELECT f FROM lf UNION SELECT f FROM rf)
SELECT a.f AS File, ef.f IS NOT NULL AS in_entities, lf.f IS NOT NULL AS in_line_counts, rf.f IS NOT NULL AS in_reports,
       entity_code, counted_code, counted_code - entity_code AS difference
FROM a LEFT JOIN ef ON a.f = ef.f LEFT JOIN lf ON a.f = lf.f LEFT JOIN rf ON a.f = rf.f
