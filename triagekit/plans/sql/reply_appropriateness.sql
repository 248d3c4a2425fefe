SELECT grade_id, ticket_id, all_four IS NOT FALSE AS response_appropriateness, all_four IS TRUE AS strictly_appropriate,
       concat_ws(',', CASE WHEN NOT contextual_relevance THEN 'contextual_relevance' END,
                      CASE WHEN NOT technical_accuracy THEN 'technical_accuracy' END,
                      CASE WHEN NOT professional_tone THEN 'professional_tone' END,
                      CASE WHEN NOT actionable_guidance THEN 'actionable_guidance' END) AS failed_criteria
FROM (
    SELECT *, contextual_relevance AND technical_accuracy AND professional_tone AND actionable_guidance AS all_four
    FROM reply_grades
)
