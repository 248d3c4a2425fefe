SELECT sequence_no, arrived_at, event_name, ticket_id, submitted_at, subject, description,
       first_name, last_name, full_name, email, company, product, issue_type,
       event_name IS NOT DISTINCT FROM 'TicketSubmitted' AS is_submission
FROM ({{decoded_records}})
WHERE envelope IS NOT NULL
