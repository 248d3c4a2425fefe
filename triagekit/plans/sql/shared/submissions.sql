-- The stream records that intake accepts.
SELECT * EXCLUDE (payload, bytes, text, envelope)
FROM ({{decoded_records}})
WHERE event_name = 'TicketSubmitted' AND ticket_id IS NOT NULL AND description IS NOT NULL
