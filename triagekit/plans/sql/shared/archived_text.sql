-- The ticket files of the archive, with their load window and their fields as text.
SELECT object_key, modified_at, time_bucket(INTERVAL 2 HOUR, modified_at) AS window_start, record,
       unnest(from_json(record, '{
           "ticket_id": "text", "submitted_at": "text", "customer_name": "text", "customer_first_name": "text",
           "customer_last_name": "text", "customer_full_name": "text", "customer_email": "text", "product": "text",
           "issue_type": "text", "subject": "text", "description": "text", "response_text": "text",
           "sentiment": "text", "sentiment_score_mixed": "text", "sentiment_score_negative": "text",
           "sentiment_score_neutral": "text", "sentiment_score_positive": "text", "priority": "text",
           "priority_reasoning": "text", "processed_at": "text"}'))
FROM (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS record FROM archive_files)
WHERE starts_with(object_key, 'tickets/')
