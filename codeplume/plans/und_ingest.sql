-- The entity export with File and LongName normalised, every other cell unchanged.
SELECT Kind, Name,
       regexp_replace(replace(replace(coalesce(File, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS File,
       regexp_replace(replace(replace(coalesce(LongName, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS LongName,
       CountLine, CountLineBlank, CountLineCode, CountLineComment, CountStmt, CountDeclFunction,
       RatioCommentToCode, AvgCyclomatic, AvgEssential, SumCyclomatic, MaxNesting, Cyclomatic, Essential
FROM und_entities
