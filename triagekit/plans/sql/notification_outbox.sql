WITH failing AS (SELECT * FROM ({{minute_failures}}) WHERE failures > 0)
SELECT 'ticket/' || execution_id AS alert_id, 'ticket' AS kind, execution_id, NULL AS workflow,
       processed_at AS raised_at, 'High Priority Ticket Alert' AS subject, {{alert_message}} AS message
FROM ({{flat_documents}})
WHERE priority = 'HIGH'
UNION ALL
SELECT 'alarm/' || workflow || strftime(minute_start, '/%Y-%m-%dT%H:%M:%S'), 'alarm', NULL, workflow,
       minute_start, 'Workflow Failure Alarm', failures || ' failed'
FROM failing
WHERE NOT EXISTS (
    SELECT 1 FROM failing AS earlier
    WHERE earlier.workflow = failing.workflow AND earlier.minute_start = failing.minute_start - INTERVAL 1 MINUTE)
