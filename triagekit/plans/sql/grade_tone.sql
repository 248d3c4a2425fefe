WITH replies AS (SELECT DISTINCT * FROM processed_tickets)
SELECT ticket_id, processed_at, has_exclamation, has_emoji, has_slang, has_contraction, professional_tone
FROM ({{rule_grades}})
