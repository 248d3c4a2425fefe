-- Each stream record once, with as much of its payload as can be decoded.
WITH as_bytes AS (
    SELECT *,
           CASE WHEN regexp_full_match(payload, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN from_base64(payload) END AS bytes
    FROM (SELECT DISTINCT * FROM ticket_stream)
),
as_text AS (SELECT *, try(decode(bytes)) AS text FROM as_bytes),
as_json AS (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS envelope FROM as_text)
SELECT *,
       envelope ->> '$.eventName' AS event_name,
       envelope ->> '$.ticketId' AS ticket_id,
       envelope ->> '$.submittedAt' AS submitted_at,
       envelope ->> '$.data.subject' AS subject,
       envelope ->> '$.data.description' AS description,
       envelope ->> '$.data.customer_contact_information.first_name' AS first_name,
       envelope ->> '$.data.customer_contact_information.last_name' AS last_name,
       envelope ->> '$.data.customer_contact_information.full_name' AS full_name,
       envelope ->> '$.data.customer_contact_information.email' AS email,
       envelope ->> '$.data.customer_contact_information.company' AS company,
       envelope ->> '$.data.product_issue_information.product' AS product,
       envelope ->> '$.data.product_issue_information.issue_type' AS issue_type
FROM as_json
