ticket_id, submitted_at, customer_first_name, customer_last_name, customer_full_name, customer_email,
product, issue_type, subject, description, response_text, sentiment,
sentiment_score_mixed, sentiment_score_negative, sentiment_score_neutral, sentiment_score_positive,
priority, priority_reasoning, processed_at
