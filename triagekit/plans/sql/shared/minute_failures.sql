-- Failed runs per workflow in every minute in which a run finished.
SELECT workflow, date_trunc('minute', finished_at) AS minute_start, count(*) FILTER (status = 'FAILED') AS failures
FROM (SELECT DISTINCT * FROM workflow_runs)
WHERE finished_at IS NOT NULL
GROUP BY ALL
