-- Distribution of function Cyclomatic values rounded half-even: value to number of function rows.
WITH fl AS (
WITH t AS (
  SELECT Kind, Name,
         regexp_replace(replace(replace(coalesce(File, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS File,
         regexp_replace(replace(replace(coalesce(LongName, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS LongName,
         regexp_extract(coalesce(MaxNesting, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_nest,
         regexp_extract(coalesce(Cyclomatic, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_cyc,
         regexp_extract(coalesce(Essential, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS t_ess
  FROM und_entities WHERE contains(Kind, 'Function')),
f AS (
  SELECT *, string_split(regexp_replace(File, '^/+|/+$', '', 'g'), '/') AS p
  FROM t WHERE File <> '' AND len(list_filter(string_split(File, '/'), lambda x: starts_with(x, '.'))) = 0)
SELECT Kind, Name, File, LongName,
       coalesce(CASE WHEN isfinite(TRY_CAST(t_nest AS DOUBLE)) THEN TRY_CAST(t_nest AS DOUBLE) END, 0e0) AS MaxNesting,
       coalesce(CASE WHEN isfinite(TRY_CAST(t_cyc AS DOUBLE)) THEN TRY_CAST(t_cyc AS DOUBLE) END, 0e0) AS Cyclomatic,
       coalesce(CASE WHEN isfinite(TRY_CAST(t_ess AS DOUBLE)) THEN TRY_CAST(t_ess AS DOUBLE) END, 0e0) AS Essential,
       coalesce(p[1], '') AS Level0, coalesce(p[2], '') AS Level1, coalesce(p[3], '') AS Level2, coalesce(p[4], '') AS Level3,
       coalesce(p[5], '') AS Level4, coalesce(p[6], '') AS Level5, coalesce(p[7], '') AS Level6, coalesce(p[8], '') AS Level7,
       coalesce(p[9], '') AS Level8, coalesce(p[10], '') AS Level9, coalesce(p[11], '') AS Level10, coalesce(p[12], '') AS Level11,
       coalesce(p[13], '') AS Level12, coalesce(p[14], '') AS Level13, coalesce(p[15], '') AS Level14, coalesce(p[16], '') AS Level15
FROM f
)
SELECT CAST(round_even(Cyclomatic, 0) AS BIGINT) AS Cyclomatic, CAST(count(*) AS BIGINT) AS Count
FROM fl GROUP BY CAST(round_even(Cyclomatic, 0) AS BIGINT)
