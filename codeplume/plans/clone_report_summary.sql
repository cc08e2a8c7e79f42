-- Per duplication report: registered paths, listed and duplicated tokens, duplicated percentage and duplications.
WITH ct AS (
WITH occ AS (
  SELECT d.report, o.path AS path, coalesce(d.lines, 0) AS lines, coalesce(d.tokens, 0) AS tokens,
         coalesce(o.begintoken, 0) AS b
  FROM cpd_duplications d, unnest(d.file) AS u(o)),
keyed AS (
  SELECT report, path, CAST(coalesce(totalNumberOfTokens, 0) AS BIGINT) AS t FROM cpd_files
  UNION ALL
  SELECT report, path, CAST(0 AS BIGINT) FROM occ),
tot AS (SELECT report, path, sum(t) AS total_tokens FROM keyed GROUP BY report, path),
pos AS (SELECT DISTINCT report, path, p FROM (SELECT report, path, unnest(range(b, b + tokens)) AS p FROM occ WHERE lines >= 10 AND tokens > 0)),
cov AS (SELECT report, path, count(*) AS clone_tokens FROM pos GROUP BY report, path)
SELECT tot.report, tot.path, CAST(tot.total_tokens AS BIGINT) AS total_tokens, CAST(coalesce(cov.clone_tokens, 0) AS BIGINT) AS clone_tokens
FROM tot LEFT JOIN cov ON tot.report IS NOT DISTINCT FROM cov.report AND tot.path IS NOT DISTINCT FROM cov.path
),
pr AS (SELECT report, count(*) AS paths, sum(total_tokens) AS total_tokens, sum(clone_tokens) AS clone_tokens FROM ct GROUP BY report),
dr AS (SELECT report, count(*) AS duplications, count(*) FILTER (WHERE lines >= 10) AS long_duplications FROM cpd_duplications GROUP BY report)
SELECT pr.report, CAST(pr.paths AS BIGINT) AS paths, CAST(pr.total_tokens AS BIGINT) AS total_tokens, CAST(pr.clone_tokens AS BIGINT) AS clone_tokens,
       CASE WHEN pr.total_tokens <> 0 THEN CAST(pr.clone_tokens AS DOUBLE) / pr.total_tokens * 100 ELSE 0e0 END AS clone_ratio,
       CAST(coalesce(dr.duplications, 0) AS BIGINT) AS duplications, CAST(coalesce(dr.long_duplications, 0) AS BIGINT) AS long_duplications
FROM pr LEFT JOIN dr ON pr.report IS NOT DISTINCT FROM dr.report
