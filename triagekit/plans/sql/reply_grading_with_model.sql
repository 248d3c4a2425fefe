WITH answers AS (
    SELECT * FROM ({{parsed_calls}})
    WHERE task = 'grade'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY call_id) = 1
),
judged AS (
    SELECT line_id, ticket_id,
           CASE WHEN subject IS NULL OR description IS NULL OR response_text IS NULL THEN 'incomplete'
                WHEN call_id IS NULL OR error_code IS NOT NULL THEN 'call_failed'
                WHEN output IS NULL THEN 'bad_completion'
                ELSE 'graded' END AS outcome,
           list_transform(
               json_extract(output, ['contextual_relevance', 'technical_accuracy', 'professional_tone',
                   'actionable_guidance']),
               lambda grade: CASE WHEN outcome = 'graded' AND json_type(grade) = 'BOOLEAN' THEN grade::BOOLEAN END)
                   AS grades
    FROM ({{exported_tickets}}) LEFT JOIN answers USING (line_id)
)
SELECT line_id, ticket_id, outcome, grades[1] AS contextual_relevance, grades[2] AS technical_accuracy,
       grades[3] AS professional_tone, grades[4] AS actionable_guidance
FROM judged
