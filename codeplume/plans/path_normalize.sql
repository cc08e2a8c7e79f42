-- Normalised path facts for every distinct raw File value of the entity export.
WITH r AS (SELECT DISTINCT coalesce(File, '') AS raw_file FROM und_entities),
n AS (
  SELECT raw_file,
         regexp_replace(replace(replace(raw_file, '\\', '/'), '\', '/'), '^/var/ci/workspace/monorepo/', '') AS File
  FROM r)
SELECT raw_file, File,
       regexp_replace(regexp_extract(regexp_replace(File, '/+', '/', 'g'), '^(.*)/[^/]*$', 1), '^/+|/+$', '', 'g') AS Dir,
       len(list_filter(string_split(File, '/'), lambda p: starts_with(p, '.'))) > 0 AS hidden,
       CASE WHEN split_part(File, '/', 1) = '' THEN 'root' ELSE split_part(File, '/', 1) END AS dir1,
       CAST(len(list_filter(string_split(regexp_replace(File, '^/+|/+$', '', 'g'), '/'), lambda p: p <> '')) AS INTEGER) AS depth
FROM n
