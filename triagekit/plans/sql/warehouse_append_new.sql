SELECT {{ticket_columns}}
FROM ({{archived_upgraded}}) ANTI JOIN processed_tickets USING (ticket_id)
WHERE ticket_id IS NOT NULL AND submitted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY modified_at, object_key) = 1
