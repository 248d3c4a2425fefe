SELECT sequence_no, run_id, submission.ticket_id, status, epoch_us(finished_at) - epoch_us(arrived_at) AS elapsed_us
FROM ({{submissions}}) AS submission
LEFT JOIN (SELECT DISTINCT * FROM workflow_runs) AS run
    ON run.ticket_id = submission.ticket_id AND started_at BETWEEN arrived_at AND arrived_at + INTERVAL 10 MINUTE
