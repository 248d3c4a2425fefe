-- The export lines that are a JSON object.
SELECT line_id, record ->> 'ticket_id' AS ticket_id, record ->> 'product' AS product,
       record ->> 'issue_type' AS issue_type, record ->> 'subject' AS subject,
       record ->> 'description' AS description, record ->> 'response_text' AS response_text
FROM (SELECT line_id, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END AS record FROM export_lines)
WHERE record IS NOT NULL
