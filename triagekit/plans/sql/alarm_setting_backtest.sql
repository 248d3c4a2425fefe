WITH counts AS ({{minute_failures}}),
settings AS (
    SELECT *, unnest([1, 3, 5]) AS periods FROM (SELECT DISTINCT workflow, unnest([0, 1, 5]) AS threshold
    FROM workflow_runs)
),
alarms AS (
    SELECT workflow, threshold, periods, minute_start,
           lag(minute_start) OVER (PARTITION BY workflow, threshold, periods ORDER BY minute_start) AS alarm_before
    FROM settings JOIN counts USING (workflow)
    WHERE failures > threshold AND periods = (
        SELECT count(*) FROM counts AS recent
        WHERE recent.workflow = settings.workflow AND recent.failures > threshold
          AND recent.minute_start BETWEEN counts.minute_start - to_minutes(periods - 1) AND counts.minute_start)
)
SELECT workflow, threshold, periods, count(minute_start) AS alarm_minutes,
       count(minute_start) FILTER (alarm_before IS DISTINCT FROM minute_start - INTERVAL 1 MINUTE) AS notifications,
       min(minute_start) AS first_alarm_at
FROM settings LEFT JOIN alarms USING (workflow, threshold, periods)
GROUP BY workflow, threshold, periods
