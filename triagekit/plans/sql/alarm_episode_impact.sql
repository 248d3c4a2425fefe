WITH failing AS (
    SELECT *, minute_start - to_minutes(row_number() OVER (PARTITION BY workflow ORDER BY minute_start)) AS island
    FROM ({{minute_failures}})
    WHERE failures > 0
),
episodes AS (
    SELECT workflow, min(minute_start) AS episode_start, max(minute_start) + INTERVAL 1 MINUTE AS episode_end,
           sum(failures)::BIGINT AS failures
    FROM failing
    GROUP BY workflow, island
)
SELECT episodes.*, count(DISTINCT run_id) AS runs_in_flight, count(DISTINCT ticket_id) AS tickets_in_flight
FROM episodes
LEFT JOIN workflow_runs AS run
    ON run.workflow = episodes.workflow AND started_at < episode_end AND finished_at >= episode_start
GROUP BY ALL
