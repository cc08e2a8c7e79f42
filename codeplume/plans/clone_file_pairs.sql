-- Pairs of different files in the same duplication of ten lines or more, with the number of such duplications and their tokens.
WITH d AS (SELECT row_number() OVER () AS id, tokens, file FROM (SELECT DISTINCT report, lines, tokens, file FROM cpd_duplications WHERE lines >= 10)),
f AS (
  SELECT DISTINCT id, coalesce(tokens, 0) AS tokens,
         regexp_replace(replace(replace(coalesce(o.path, ''), '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS f
  FROM d, unnest(d.file) AS u(o))
SELECT a.f AS file_a, b.f AS file_b, CAST(count(*) AS BIGINT) AS duplications, CAST(sum(a.tokens) AS BIGINT) AS tokens
FROM f a JOIN f b ON a.id = b.id AND a.f < b.f
GROUP BY 1, 2
