-- Sixty equal-width bins of the comment-to-code ratio over entity file rows.
WITH t AS (
  SELECT regexp_extract(coalesce(RatioCommentToCode, ''), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS tx
  FROM und_entities WHERE contains(Kind, 'File')),
v AS (SELECT coalesce(CASE WHEN isfinite(TRY_CAST(tx AS DOUBLE)) THEN TRY_CAST(tx AS DOUBLE) END, 0e0) AS x FROM t),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 60e0 AS w FROM v),
b AS (
  SELECT CASE WHEN r.hi = r.lo THEN 0 ELSE least(CAST(floor((v.x - r.lo) / r.w) AS INTEGER), 59) END AS bin
  FROM v, r)
SELECT CAST(b.bin AS INTEGER) AS bin, r.lo + b.bin * r.w AS lo, r.lo + b.bin * r.w + r.w AS hi, CAST(count(*) AS BIGINT) AS count
FROM b, r GROUP BY b.bin, r.lo, r.w
