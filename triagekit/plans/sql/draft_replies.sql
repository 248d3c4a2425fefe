WITH ranked AS (SELECT * EXCLUDE (response_text) FROM ({{flat_documents}}))
SELECT execution_id, scenario_id, len(steps)::INT AS step_count, promised_window, response_text
FROM ({{drafted_replies}})
