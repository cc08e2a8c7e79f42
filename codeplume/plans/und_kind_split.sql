-- Entity rows split by kind word; a row appears once per word its Kind contains.
WITH w(split) AS (VALUES ('File'), ('Function'), ('Class'))
SELECT w.split, e.Kind, e.Name,
       regexp_replace(replace(replace(coalesce(e.File, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS File,
       regexp_replace(replace(replace(coalesce(e.LongName, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS LongName,
       e.CountLine, e.CountLineBlank, e.CountLineCode, e.CountLineComment, e.CountStmt, e.CountDeclFunction,
       e.RatioCommentToCode, e.AvgCyclomatic, e.AvgEssential, e.SumCyclomatic, e.MaxNesting, e.Cyclomatic, e.Essential
FROM und_entities e JOIN w ON contains(e.Kind, w.split)
