-- Directory-hierarchy rollup of usable entity file rows, level 0 plus up to eight levels.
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
  WHERE f <> '' AND len(list_filter(string_split(f, '/'), lambda p: starts_with(p, '.'))) = 0),
k AS (SELECT string_split(dir, '/') AS parts, src, tot, com FROM d WHERE dir <> ''),
lim AS (SELECT least(8, coalesce(max(len(parts)), 0)) AS top FROM k),
lv AS (
  SELECT 0 AS Level, 'ALL_FILES' AS Path, src, tot, com FROM k
  UNION ALL
  SELECT i AS Level, CASE WHEN len(parts) >= i THEN array_to_string(parts[1:i], '/') ELSE 'root' END AS Path, src, tot, com
  FROM k, lim, range(1, lim.top + 1) AS r(i))
SELECT CAST(Level AS INTEGER) AS Level, Path,
       CAST(trunc(sum(src)) AS BIGINT) AS SourceLines, CAST(trunc(sum(tot)) AS BIGINT) AS TotalLines,
       CAST(trunc(sum(com)) AS BIGINT) AS CommentLines, CAST(count(*) AS BIGINT) AS FileCount
FROM lv GROUP BY Level, Path
