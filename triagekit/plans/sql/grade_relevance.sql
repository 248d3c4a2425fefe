WITH replies AS (SELECT DISTINCT * FROM processed_tickets)
SELECT ticket_id, processed_at, names_product, names_issue, contextual_relevance FROM ({{rule_grades}})
