-- The archived texts that exceed the warehouse's limits in bytes.
SELECT object_key, column_name, length(value) AS characters, strlen(value) AS bytes,
       CASE WHEN column_name IN ('sentiment', 'priority') THEN 20
            WHEN column_name = 'subject' THEN 500
            WHEN column_name IN ('description', 'response_text', 'priority_reasoning') THEN 5000
            ELSE 50 END AS allowed
FROM ({{archived_upgraded}})
UNPIVOT (value FOR column_name IN (
    ticket_id, customer_first_name, customer_last_name, customer_full_name, customer_email, product, issue_type,
    subject, description, response_text, sentiment, priority, priority_reasoning))
WHERE bytes > allowed
