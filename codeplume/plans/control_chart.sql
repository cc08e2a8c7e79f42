-- Mean and two-sample-standard-deviation limits of mean cyclomatic complexity over the history.
WITH s AS (SELECT count(AvgCyclomatic) AS n, avg(AvgCyclomatic) AS mean, stddev_samp(AvgCyclomatic) AS sd FROM metric_history)
SELECT CAST(n AS BIGINT) AS n, mean,
       CASE WHEN n >= 2 THEN sd END AS std,
       CASE WHEN n >= 2 THEN mean + 2 * sd END AS upper,
       CASE WHEN n >= 2 THEN mean - 2 * sd END AS lower
FROM s
