-- The line-count table without the total row, file names normalised.
SELECT language,
       regexp_replace(replace(replace(coalesce(filename, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS filename,
       blank, comment, code
FROM cloc_files WHERE language IS DISTINCT FROM 'SUM'
