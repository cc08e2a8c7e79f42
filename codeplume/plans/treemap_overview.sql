-- Nodes of five treemaps down to the third directory level, with the extreme colours of each treemap's rows.
SELECT * FROM (
WITH t AS (
  SELECT regexp_replace(replace(replace(coalesce(File, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS f,
         regexp_extract(coalesce(CountLineCode, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_size,
         regexp_extract(coalesce(RatioCommentToCode, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_colour
  FROM und_entities WHERE contains(Kind, 'File')),
v AS (
  SELECT string_split(regexp_replace(f, '^/+|/+$', '', 'g'), '/') AS parts,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_size AS DOUBLE)) THEN TRY_CAST(t_size AS DOUBLE) END, 0e0) AS size,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_colour AS DOUBLE)) THEN TRY_CAST(t_colour AS DOUBLE) END, 0e0) AS colour
  FROM t),
x AS (
  SELECT array_to_string(parts[1:k], '/') AS id,
         CASE WHEN k = 1 THEN '' ELSE array_to_string(parts[1:k - 1], '/') END AS parent,
         parts[k] AS label, CAST(k AS INTEGER) AS depth, size, colour
  FROM v, range(1, len(parts) + 1) AS r(k)
  WHERE size > 0)
SELECT 'und_treemap_loc_comment' AS treemap, id, parent, label, depth, sum(size) AS value, sum(size * colour) / sum(size) AS colour,
       (SELECT min(colour) FROM x) AS colour_min, (SELECT max(colour) FROM x) AS colour_max
FROM x WHERE depth <= 3 GROUP BY id, parent, label, depth)
UNION ALL
SELECT * FROM (
WITH t AS (
  SELECT regexp_replace(replace(replace(coalesce(File, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS f,
         regexp_extract(coalesce(CountLineCode, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_size,
         regexp_extract(coalesce(AvgCyclomatic, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_colour
  FROM und_entities WHERE contains(Kind, 'File')),
v AS (
  SELECT string_split(regexp_replace(f, '^/+|/+$', '', 'g'), '/') AS parts,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_size AS DOUBLE)) THEN TRY_CAST(t_size AS DOUBLE) END, 0e0) AS size,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_colour AS DOUBLE)) THEN TRY_CAST(t_colour AS DOUBLE) END, 0e0) AS colour
  FROM t),
x AS (
  SELECT array_to_string(parts[1:k], '/') AS id,
         CASE WHEN k = 1 THEN '' ELSE array_to_string(parts[1:k - 1], '/') END AS parent,
         parts[k] AS label, CAST(k AS INTEGER) AS depth, size, colour
  FROM v, range(1, len(parts) + 1) AS r(k)
  WHERE size > 0)
SELECT 'und_treemap_loc_cyclomatic' AS treemap, id, parent, label, depth, sum(size) AS value, sum(size * colour) / sum(size) AS colour,
       (SELECT min(colour) FROM x) AS colour_min, (SELECT max(colour) FROM x) AS colour_max
FROM x WHERE depth <= 3 GROUP BY id, parent, label, depth)
UNION ALL
SELECT * FROM (
WITH t AS (
  SELECT regexp_replace(replace(replace(coalesce(File, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS f,
         regexp_extract(coalesce(CountLineCode, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_size,
         regexp_extract(coalesce(AvgEssential, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_colour
  FROM und_entities WHERE contains(Kind, 'File')),
v AS (
  SELECT string_split(regexp_replace(f, '^/+|/+$', '', 'g'), '/') AS parts,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_size AS DOUBLE)) THEN TRY_CAST(t_size AS DOUBLE) END, 0e0) AS size,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_colour AS DOUBLE)) THEN TRY_CAST(t_colour AS DOUBLE) END, 0e0) AS colour
  FROM t),
x AS (
  SELECT array_to_string(parts[1:k], '/') AS id,
         CASE WHEN k = 1 THEN '' ELSE array_to_string(parts[1:k - 1], '/') END AS parent,
         parts[k] AS label, CAST(k AS INTEGER) AS depth, size, colour
  FROM v, range(1, len(parts) + 1) AS r(k)
  WHERE size > 0)
SELECT 'und_treemap_loc_essential' AS treemap, id, parent, label, depth, sum(size) AS value, sum(size * colour) / sum(size) AS colour,
       (SELECT min(colour) FROM x) AS colour_min, (SELECT max(colour) FROM x) AS colour_max
FROM x WHERE depth <= 3 GROUP BY id, parent, label, depth)
UNION ALL
SELECT * FROM (
WITH t AS (
  SELECT regexp_replace(replace(replace(coalesce(File, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS f,
         regexp_extract(coalesce(CountLine, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_size,
         regexp_extract(coalesce(CountLineComment, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_comment
  FROM und_entities WHERE contains(Kind, 'File')),
v AS (
  SELECT string_split(regexp_replace(f, '^/+|/+$', '', 'g'), '/') AS parts,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_size AS DOUBLE)) THEN TRY_CAST(t_size AS DOUBLE) END, 0e0) AS size,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_comment AS DOUBLE)) THEN TRY_CAST(t_comment AS DOUBLE) END, 0e0) AS comment
  FROM t),
x AS (
  SELECT array_to_string(parts[1:k], '/') AS id,
         CASE WHEN k = 1 THEN '' ELSE array_to_string(parts[1:k - 1], '/') END AS parent,
         parts[k] AS label, CAST(k AS INTEGER) AS depth, size, comment / size * 100 AS colour
  FROM v, range(1, len(parts) + 1) AS r(k)
  WHERE size > 0)
SELECT 'und_treemap_line_comment' AS treemap, id, parent, label, depth, sum(size) AS value, sum(size * colour) / sum(size) AS colour,
       (SELECT min(colour) FROM x) AS colour_min, (SELECT max(colour) FROM x) AS colour_max
FROM x WHERE depth <= 3 GROUP BY id, parent, label, depth)
UNION ALL
SELECT * FROM (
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
, v AS (SELECT string_split(regexp_replace(File, '^/+|/+$', '', 'g'), '/') AS parts, CAST(PmdTotalTokens AS DOUBLE) AS size, PmdCloneRatio AS colour
        FROM ratio WHERE PmdTotalTokens > 0),
x AS (
  SELECT array_to_string(parts[1:k], '/') AS id,
         CASE WHEN k = 1 THEN '' ELSE array_to_string(parts[1:k - 1], '/') END AS parent,
         parts[k] AS label, CAST(k AS INTEGER) AS depth, size, colour
  FROM v, range(1, len(parts) + 1) AS r(k))
SELECT 'clone_treemap' AS treemap, id, parent, label, depth, sum(size) AS value, sum(size * colour) / sum(size) AS colour,
       (SELECT min(colour) FROM x) AS colour_min, (SELECT max(colour) FROM x) AS colour_max
FROM x WHERE depth <= 3 GROUP BY id, parent, label, depth)
