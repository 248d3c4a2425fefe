SELECT sequence_no, partition_key, arrived_at,
       CASE WHEN bytes IS NULL THEN 'bad_base64'
            WHEN text IS NULL THEN 'bad_utf8'
            WHEN envelope IS NULL THEN 'bad_json'
            WHEN event_name = 'TicketSubmitted' AND ticket_id IS NULL THEN 'no_ticket_id'
            WHEN event_name = 'TicketSubmitted' AND description IS NULL THEN 'no_description' END AS reason,
       payload
FROM ({{decoded_records}})
WHERE reason IS NOT NULL
