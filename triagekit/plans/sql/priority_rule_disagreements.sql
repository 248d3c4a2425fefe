WITH scored AS (
    SELECT ticket_id, subject, description, sentiment, priority AS model_priority
    FROM ({{latest_tickets}})
    WHERE sentiment IN ('MIXED', 'NEGATIVE', 'NEUTRAL', 'POSITIVE') AND priority IN ('HIGH', 'MEDIUM', 'NORMAL')
)
SELECT ticket_id, sentiment, impact, model_priority, priority AS rule_priority,
       if(priority = 'HIGH' OR model_priority = 'NORMAL', 'under', 'over') AS direction
FROM ({{rule_priority}})
WHERE model_priority <> priority
