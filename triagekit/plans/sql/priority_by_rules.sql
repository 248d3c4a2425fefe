WITH scored AS ({{cue_sentiment}})
SELECT sequence_no, ticket_id, sentiment, impact, priority, priority_reasoning FROM ({{rule_priority}})
