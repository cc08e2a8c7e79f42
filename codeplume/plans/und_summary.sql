-- One-row summary of the entity export: file rows counted, line sums over all rows.
WITH t AS (
  SELECT Kind,
         regexp_extract(coalesce(CountLineCode, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_loc,
         regexp_extract(coalesce(CountLine, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_lines,
         regexp_extract(coalesce(CountLineComment, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_comment
  FROM und_entities),
v AS (
  SELECT Kind,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_loc AS DOUBLE)) THEN TRY_CAST(t_loc AS DOUBLE) END, 0e0) AS loc,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_lines AS DOUBLE)) THEN TRY_CAST(t_lines AS DOUBLE) END, 0e0) AS lines,
         coalesce(CASE WHEN isfinite(TRY_CAST(t_comment AS DOUBLE)) THEN TRY_CAST(t_comment AS DOUBLE) END, 0e0) AS comment
  FROM t),
s AS (
  SELECT CAST(count(*) FILTER (WHERE contains(Kind, 'File')) AS BIGINT) AS FileCount,
         CAST(trunc(coalesce(sum(loc), 0)) AS BIGINT) AS CountLineCode,
         CAST(trunc(coalesce(sum(lines), 0)) AS BIGINT) AS CountLine,
         CAST(trunc(coalesce(sum(comment), 0)) AS BIGINT) AS CountLineComment
  FROM v)
SELECT FileCount, CountLineCode, CountLine, CountLineComment,
       CASE WHEN CountLineCode = 0 THEN 0e0 ELSE CAST(CountLineComment AS DOUBLE) / CountLineCode * 100 END AS RatioCommentToCode
FROM s
