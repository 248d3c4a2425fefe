WITH failed AS (
    SELECT *, (
        SELECT epoch_us(min(success.finished_at)) - epoch_us(failure.finished_at)
        FROM workflow_runs AS success
        WHERE success.status = 'SUCCEEDED' AND success.ticket_id = failure.ticket_id
          AND success.finished_at > failure.finished_at) / 1e6 AS recovery
    FROM (SELECT DISTINCT * FROM workflow_runs) AS failure
    WHERE status = 'FAILED' AND finished_at IS NOT NULL
)
SELECT workflow, failed_step, count(*) AS failures, count(DISTINCT ticket_id) AS tickets, count(recovery) AS recovered,
       avg(recovery) AS mean_recovery_seconds, max(recovery) AS max_recovery_seconds
FROM failed
GROUP BY workflow, failed_step
