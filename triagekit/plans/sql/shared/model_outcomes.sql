-- What the logged model calls make of each accepted submission.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sequence_no ORDER BY call_id) AS attempt,
           count(*) OVER (PARTITION BY sequence_no) AS logged
    FROM ({{parsed_calls}})
    WHERE task = 'reply'
),
last_used AS (
    SELECT * FROM numbered
    WHERE attempt IN (4, logged) OR coalesce(error_code, '') NOT IN ('service', 'runtime', 'client', 'throttled')
    QUALIFY row_number() OVER (PARTITION BY sequence_no ORDER BY attempt) = 1
),
judged AS (
    SELECT sequence_no, ticket_id, coalesce(attempt, 0)::INT AS attempts,
           output ->> ['customer_response', 'priority', 'priority_reasoning'] AS fields,
           CASE WHEN attempt IS NULL OR error_code IS NOT NULL THEN 'call_failed'
                WHEN list_count(fields) = 3 THEN 'stored'
                ELSE 'bad_completion' END AS outcome
    FROM ({{submissions}}) LEFT JOIN last_used USING (sequence_no)
)
SELECT sequence_no, ticket_id, attempts, outcome,
       if(outcome = 'stored', fields[1], NULL) AS response_text,
       if(outcome = 'stored', fields[2], NULL) AS priority,
       if(outcome = 'stored', fields[3], NULL) AS priority_reasoning,
       outcome = 'stored' AND fields[2] = 'HIGH' AS alerted
FROM judged
