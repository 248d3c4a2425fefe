WITH counts AS ({{minute_failures}}),
minutes AS (
    SELECT workflow, unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
    FROM counts
    GROUP BY workflow
)
SELECT workflow, minute_start, failures,
       CASE WHEN failures > 0 THEN 'ALARM' WHEN failures = 0 THEN 'OK' ELSE 'INSUFFICIENT_DATA' END AS state,
       state = 'ALARM' AND coalesce(lag(failures) OVER (PARTITION BY workflow ORDER BY minute_start), 0) = 0 AS notify
FROM minutes LEFT JOIN counts USING (workflow, minute_start)
