-- One-row line-count summary over all rows but the counter's total row.
SELECT CAST(coalesce(sum(code), 0) AS BIGINT) AS CountLineCode, CAST(coalesce(sum(comment), 0) AS BIGINT) AS CountLineComment,
       CAST(coalesce(sum(blank), 0) AS BIGINT) AS CountLineBlank, CAST(count(*) AS BIGINT) AS Files
FROM cloc_files WHERE language IS DISTINCT FROM 'SUM'
