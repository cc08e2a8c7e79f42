-- Treemap nodes over entity file rows: total lines as area, comment lines per line (percent) as colour.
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
SELECT id, parent, label, depth, sum(size) AS value, sum(size * colour) / sum(size) AS colour
FROM x GROUP BY id, parent, label, depth
