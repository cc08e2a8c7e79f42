-- Summary row of the directory-hierarchy workbook over usable entity file rows.
WITH t AS (
  SELECT regexp_replace(replace(replace(coalesce(File, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS f,
         regexp_extract(coalesce(CountLineCode, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_src,
         regexp_extract(coalesce(CountLine, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_tot,
         regexp_extract(coalesce(CountLineComment, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_com
  FROM und_entities WHERE contains(Kind, 'File')),
d AS (
  SELECT regexp_replace(regexp_extract(regexp_replace(f, '/+', '/', 'g'), '^(.*)/[^/]*$', 1), '^/+|/+$', '', 'g') AS dir,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_src AS DOUBLE)) THEN TRY_CAST(t_src AS DOUBLE) END, 0e0) AS src,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_tot AS DOUBLE)) THEN TRY_CAST(t_tot AS DOUBLE) END, 0e0) AS tot,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_com AS DOUBLE)) THEN TRY_CAST(t_com AS DOUBLE) END, 0e0) AS com
  FROM t
  WHERE f <> '' AND len(list_filter(string_split(f, '/'), lambda p: starts_with(p, '.'))) = 0)
SELECT 'understand' AS Source, CAST(8 AS INTEGER) AS MaxLevel, CAST(count(*) AS BIGINT) AS Rows,
       CAST(trunc(coalesce(sum(src), 0)) AS BIGINT) AS TotalSourceLines,
       CAST(trunc(coalesce(sum(tot), 0)) AS BIGINT) AS TotalLines,
       CAST(trunc(coalesce(sum(com), 0)) AS BIGINT) AS TotalCommentLines
FROM d WHERE dir <> ''
