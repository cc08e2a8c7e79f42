-- Unbroken runs of lines that some duplication of ten lines or more covers, found by listing every covered line.
WITH l AS (
  SELECT DISTINCT regexp_replace(replace(replace(coalesce(o.path, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS File,
         unnest(range(o.line, o.endline + 1)) AS n
  FROM cpd_duplications d, unnest(d.file) AS u(o)
  WHERE d.lines >= 10 AND o.line <= o.endline),
g AS (SELECT File, n, n - row_number() OVER (PARTITION BY File ORDER BY n) AS run FROM l)
SELECT File, CAST(min(n) AS BIGINT) AS from_line, CAST(max(n) AS BIGINT) AS to_line FROM g GROUP BY File, run
