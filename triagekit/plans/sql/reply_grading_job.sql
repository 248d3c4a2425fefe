WITH replies AS ({{exported_tickets}})
SELECT ticket_id, contextual_relevance, technical_accuracy, professional_tone, actionable_guidance,
       contextual_relevance AND technical_accuracy AND professional_tone AND actionable_guidance
           AS response_appropriateness
FROM ({{rule_grades}})
