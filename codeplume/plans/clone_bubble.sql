-- Per merged row: code lines, duplicated percentage and duplicated tokens as numbers.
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
, e AS (
  SELECT regexp_replace(replace(replace(coalesce(File, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS f,
         CountLineCode, CountLine, CountLineComment, RatioCommentToCode, AvgCyclomatic, AvgEssential
  FROM und_entities WHERE contains(Kind, 'File')),
m AS (
  SELECT coalesce(e.f, ratio.File) AS File, e.CountLineCode, e.CountLine, e.CountLineComment, e.RatioCommentToCode,
         e.AvgCyclomatic, e.AvgEssential, ratio.PmdTotalTokens, ratio.PmdCloneTokensSum, ratio.PmdCloneRatio
  FROM e FULL OUTER JOIN ratio ON e.f = ratio.File),
mt AS (
  SELECT File,
         regexp_extract(coalesce(CountLineCode, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_loc,
         regexp_extract(coalesce(CountLine, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_lines,
         regexp_extract(coalesce(CountLineComment, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_comment,
         regexp_extract(coalesce(RatioCommentToCode, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_ratio,
         regexp_extract(coalesce(AvgCyclomatic, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_cyc,
         regexp_extract(coalesce(AvgEssential, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_ess,
         PmdTotalTokens, PmdCloneTokensSum, PmdCloneRatio
  FROM m),
mn AS (
  SELECT File,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_loc AS DOUBLE)) THEN TRY_CAST(t_loc AS DOUBLE) END, 0e0) AS CountLineCode,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_lines AS DOUBLE)) THEN TRY_CAST(t_lines AS DOUBLE) END, 0e0) AS CountLine,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_comment AS DOUBLE)) THEN TRY_CAST(t_comment AS DOUBLE) END, 0e0) AS CountLineComment,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_ratio AS DOUBLE)) THEN TRY_CAST(t_ratio AS DOUBLE) END, 0e0) AS RatioCommentToCode,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_cyc AS DOUBLE)) THEN TRY_CAST(t_cyc AS DOUBLE) END, 0e0) AS AvgCyclomatic,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_ess AS DOUBLE)) THEN TRY_CAST(t_ess AS DOUBLE) END, 0e0) AS AvgEssential,
         coalesce(CAST(PmdTotalTokens AS DOUBLE), 0e0) AS PmdTotalTokens,
         coalesce(CAST(PmdCloneTokensSum AS DOUBLE), 0e0) AS PmdCloneTokensSum,
         coalesce(PmdCloneRatio, 0e0) AS PmdCloneRatio
  FROM mt),
ms AS (SELECT *, 0.4 * AvgCyclomatic + 0.3 * AvgEssential + 0.3 * PmdCloneRatio AS risk_score FROM mn),
dm AS (
  SELECT CASE WHEN split_part(File, '/', 1) = '' THEN 'root' ELSE split_part(File, '/', 1) END AS dir1,
         sum(CountLineCode) AS CountLineCode, avg(AvgCyclomatic) AS AvgCyclomatic, avg(AvgEssential) AS AvgEssential,
         avg(RatioCommentToCode) AS RatioCommentToCode, avg(PmdCloneRatio) AS PmdCloneRatio, sum(PmdCloneTokensSum) AS PmdCloneTokensSum
  FROM mn GROUP BY 1)
SELECT File, CountLineCode, PmdCloneRatio, PmdCloneTokensSum FROM mn
