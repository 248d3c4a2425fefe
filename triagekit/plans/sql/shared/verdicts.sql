-- The rows of "grades" once for each criterion, and once for all four together.
SELECT *
FROM (
    SELECT *,
           (contextual_relevance AND technical_accuracy AND professional_tone AND actionable_guidance) IS NOT FALSE
               AS response_appropriateness
    FROM grades
)
UNPIVOT INCLUDE NULLS (verdict FOR criterion IN (
    contextual_relevance, technical_accuracy, professional_tone, actionable_guidance, response_appropriateness))
