-- One point per entity file row with numeric code lines, complexity and comment lines.
WITH t AS (
  SELECT Kind,
         regexp_replace(replace(replace(coalesce(File, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS File,
         regexp_extract(coalesce(CountLineCode, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_loc,
         regexp_extract(coalesce(AvgCyclomatic, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_cyc,
         regexp_extract(coalesce(CountLineComment, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_comment,
         regexp_extract(coalesce(AvgEssential, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_ess
  FROM und_entities WHERE contains(Kind, 'File'))
SELECT File, Kind,
       coalesce(CASE WHEN isfinite(TRY_CAST(t_loc AS DOUBLE)) THEN TRY_CAST(t_loc AS DOUBLE) END, 0e0) AS CountLineCode,
       coalesce(CASE WHEN isfinite(TRY_CAST(t_cyc AS DOUBLE)) THEN TRY_CAST(t_cyc AS DOUBLE) END, 0e0) AS AvgCyclomatic,
       coalesce(CASE WHEN isfinite(TRY_CAST(t_comment AS DOUBLE)) THEN TRY_CAST(t_comment AS DOUBLE) END, 0e0) AS CountLineComment,
       coalesce(CASE WHEN isfinite(TRY_CAST(t_ess AS DOUBLE)) THEN TRY_CAST(t_ess AS DOUBLE) END, 0e0) AS AvgEssential
FROM t
