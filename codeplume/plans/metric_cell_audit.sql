-- Per kind and metric: cells that are null, blank, a plain decimal number, or anything else.
WITH c AS (
  SELECT Kind, unnest([
    {'metric': 'CountLine', 'x': CountLine}, {'metric': 'CountLineBlank', 'x': CountLineBlank}, {'metric': 'CountLineCode', 'x': CountLineCode},
    {'metric': 'CountLineComment', 'x': CountLineComment}, {'metric': 'CountStmt', 'x': CountStmt}, {'metric': 'CountDeclFunction', 'x': CountDeclFunction},
    {'metric': 'RatioCommentToCode', 'x': RatioCommentToCode}, {'metric': 'AvgCyclomatic', 'x': AvgCyclomatic}, {'metric': 'AvgEssential', 'x': AvgEssential},
    {'metric': 'SumCyclomatic', 'x': SumCyclomatic}, {'metric': 'MaxNesting', 'x': MaxNesting}, {'metric': 'Cyclomatic', 'x': Cyclomatic},
    {'metric': 'Essential', 'x': Essential}]) AS m
  FROM und_entities),
s AS (
  SELECT Kind, m.metric AS metric, m.x IS NULL AS missing, regexp_full_match(m.x, '\s*') AS blank,
         regexp_full_match(m.x, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS number
  FROM c)
SELECT Kind, metric, CAST(count(*) FILTER (missing) AS BIGINT) AS missing, CAST(count(*) FILTER (blank) AS BIGINT) AS blank,
       CAST(count(*) FILTER (number) AS BIGINT) AS number, CAST(count(*) FILTER (NOT missing AND NOT blank AND NOT number) AS BIGINT) AS unreadable
FROM s GROUP BY Kind, metric
