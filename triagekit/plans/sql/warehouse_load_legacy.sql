SELECT ticket_id, submitted_at, customer_name, customer_email, product, issue_type, subject, description, sentiment,
       list_transform([COLUMNS('sentiment_score.*')], {{parse_number}})[1] AS '\0',
       response_text, priority, priority_reasoning, processed_at
FROM ({{archived_text}})
WHERE ticket_id IS NOT NULL AND submitted_at IS NOT NULL
