-- Empirical distribution of the per-file duplicated percentage: share of files at or below each value.
WITH
occ AS (
  SELECT d.report, o.path AS path, coalesce(d.lines, 0) AS lines, coalesce(d.tokens, 0) AS tokens,
         coalesce(o.begintoken, 0) AS b
  FROM cpd_duplications d, unnest(d.file) AS u(o)),
keyed AS (
  SELECT report, path, CAST(coalesce(totalNumberOfTokens, 0) AS BIGINT) AS t FROM cpd_files
  UNION ALL
  SELECT report, path, CAST(0 AS BIGINT) FROM occ),
tot AS (SELECT report, path, sum(t) AS total_tokens FROM keyed GROUP BY report, path),
pos AS (SELECT DISTINCT report, path, p FROM (SELECT report, path, unnest(range(b, b + tokens)) AS p FROM occ WHERE lines >= 10 AND tokens > 0)),
cov AS (SELECT report, path, count(*) AS clone_tokens FROM pos GROUP BY report, path),
ct AS (
  SELECT tot.path, tot.total_tokens, coalesce(cov.clone_tokens, 0) AS clone_tokens
  FROM tot LEFT JOIN cov ON tot.report IS NOT DISTINCT FROM cov.report AND tot.path IS NOT DISTINCT FROM cov.path),
cr AS (
  SELECT regexp_replace(replace(replace(coalesce(path, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS File,
         CAST(sum(total_tokens) AS BIGINT) AS PmdTotalTokens, CAST(sum(clone_tokens) AS BIGINT) AS PmdCloneTokensSum
  FROM ct GROUP BY 1)
, ratio AS (SELECT File, PmdTotalTokens, PmdCloneTokensSum,
       CASE WHEN PmdTotalTokens = 0 THEN 0e0 ELSE CAST(PmdCloneTokensSum AS DOUBLE) / PmdTotalTokens * 100 END AS PmdCloneRatio
FROM cr)
, n AS (SELECT count(*) AS n FROM ratio)
SELECT DISTINCT r.PmdCloneRatio, CAST((SELECT count(*) FROM ratio r2 WHERE r2.PmdCloneRatio <= r.PmdCloneRatio) AS DOUBLE) / n.n AS ecdf
FROM ratio r, n
