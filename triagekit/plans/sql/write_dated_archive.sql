SELECT execution_id,
       strftime(processed_at, 'tickets/%Y/%m/%d/ticket_') || coalesce(ticket_id, 'None') || '.json' AS archive_key,
       processed_at::DATE AS processed_date, ticket_id, submitted_at,
       first_name AS customer_first_name, last_name AS customer_last_name, full_name AS customer_full_name,
       email AS customer_email, product, issue_type, subject, description, response_text, sentiment,
       coalesce(scores.Mixed, 0) AS sentiment_score_mixed, coalesce(scores.Negative, 0) AS sentiment_score_negative,
       coalesce(scores.Neutral, 0) AS sentiment_score_neutral, coalesce(scores.Positive, 0) AS sentiment_score_positive,
       priority, priority_reasoning,
       replace(strftime(processed_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS processed_at
FROM ({{flat_documents}})
