WITH subscribers AS (
    SELECT DISTINCT regexp_replace(unnest(string_split(emails, ',')), '^\s+|\s+$', '', 'g') AS address
    FROM subscriber_lists
), failures AS (
    SELECT DISTINCT run_id, workflow, reported_at, date_trunc('minute', finished_at) AS minute_start
    FROM workflow_runs
    WHERE status = 'FAILED' AND finished_at IS NOT NULL
), outbox AS (
    SELECT 'ticket' AS kind, execution_id AS source_id, NULL AS workflow, NULL AS minute_start,
           processed_at AS raised_at, 'High Priority Ticket Alert' AS subject, {{alert_message}} AS message
    FROM ({{flat_documents}})
    WHERE priority = 'HIGH'
    UNION ALL
    SELECT 'alarm', run_id, workflow, minute_start, reported_at, 'Workflow Failure Alarm', '1 failed'
    FROM failures
    WHERE NOT EXISTS (
        SELECT 1 FROM failures AS earlier
        WHERE earlier.workflow = failures.workflow
          AND (earlier.reported_at, earlier.run_id) < (failures.reported_at, failures.run_id)
          AND abs(epoch(earlier.minute_start) - epoch(failures.minute_start)) <= 60)
)
SELECT kind, source_id, unnest(ARRAY(SELECT address FROM subscribers WHERE address <> '')) AS recipient,
       workflow, minute_start, raised_at, subject, message
FROM outbox
