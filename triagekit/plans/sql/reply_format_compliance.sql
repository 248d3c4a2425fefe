SELECT ticket_id, processed_at,
       len(regexp_extract_all(reply, '[^ \t\r\n]+'))::INT AS word_count,
       word_count < 150 AS within_limit,
       coalesce(customer_full_name <> '' AND contains(split_part(reply, chr(10), 1), customer_full_name), false)
           AS greets_by_name,
       contains(reply, ticket_id) AS cites_ticket,
       nullif(regexp_extract(reply, '2-4 hours|1-2 business days|2-3 business days'), '') AS promised_window,
       coalesce(promised_window = {{contact_window}}, false) AS window_matches
FROM (SELECT DISTINCT *, coalesce(response_text, '') AS reply FROM processed_tickets)
