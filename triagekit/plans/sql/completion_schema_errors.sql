WITH checked AS (
    SELECT *, list_filter(
               if(task = 'reply', ['customer_response', 'priority', 'priority_reasoning'],
                  ['contextual_relevance', 'technical_accuracy', 'professional_tone', 'actionable_guidance']),
               lambda name: json_type(output, '$.' || name) IS DISTINCT
                   FROM if(task = 'reply', 'VARCHAR', 'BOOLEAN')) AS bad
    FROM ({{parsed_calls}})
    WHERE error_code IS NULL AND task IN ('reply', 'grade')
)
SELECT call_id, task,
       CASE WHEN answer IS NULL THEN 'bad_json' WHEN output IS NULL THEN 'no_output' ELSE 'bad_field' END AS problem,
       if(problem = 'bad_field', array_to_string(bad, ','), NULL) AS bad_fields
FROM checked
WHERE len(bad) > 0
