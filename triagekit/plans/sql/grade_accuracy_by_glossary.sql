WITH replies AS (SELECT DISTINCT * FROM processed_tickets)
SELECT ticket_id, processed_at, safe_terms, unsafe_terms, technical_accuracy FROM ({{rule_grades}})
