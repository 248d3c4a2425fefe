WITH replies AS (SELECT DISTINCT * FROM processed_tickets)
SELECT ticket_id, processed_at, step_count, specific_steps, actionable_guidance FROM ({{rule_grades}})
