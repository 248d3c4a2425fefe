WITH subscribers AS (
    SELECT DISTINCT regexp_replace(unnest(string_split(emails, ',')), '^\s+|\s+$', '', 'g') AS address
    FROM subscriber_lists
)
SELECT execution_id, unnest(ARRAY(SELECT address FROM subscribers WHERE address <> '')) AS recipient,
       ticket_id, {{alert_message}} AS message
FROM ({{flat_documents}})
WHERE priority = 'HIGH'
