WITH scored AS ({{cue_sentiment}})
SELECT sequence_no, ticket_id, submitted_at, 'High Priority Ticket Alert' AS alert_subject, {{alert_message}} AS message
FROM ({{rule_priority}})
WHERE priority = 'HIGH'
