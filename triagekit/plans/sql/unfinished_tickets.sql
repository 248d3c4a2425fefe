WITH submitted AS (
    SELECT ticket_id, count(*) AS records, max(sequence_no) AS last_sequence_no, min(arrived_at) AS first_arrived_at
    FROM ({{submissions}})
    GROUP BY ticket_id
),
last_runs AS (
    SELECT *, count(*) OVER (PARTITION BY ticket_id) AS runs
    FROM (SELECT DISTINCT * FROM workflow_runs)
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT submitted.*, coalesce(runs, 0) AS runs, status AS last_status, failed_step
FROM submitted LEFT JOIN last_runs USING (ticket_id)
WHERE NOT EXISTS (SELECT 1 FROM workflow_runs AS run
    WHERE run.ticket_id = submitted.ticket_id AND run.status = 'SUCCEEDED')
