WITH executions AS (SELECT * FROM ({{flat_documents}}) WHERE ticket_id IS NOT NULL)
SELECT ticket_id, count(*) OVER (PARTITION BY ticket_id) AS urgent_documents,
       execution_id, processed_at, priority, email AS customer_email
FROM executions
WHERE upper(trim(priority, ' ')) IN ('HIGH', 'CRITICAL')
  AND ticket_id NOT IN (SELECT ticket_id FROM executions WHERE priority = 'HIGH')
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY processed_at, execution_id) = 1
