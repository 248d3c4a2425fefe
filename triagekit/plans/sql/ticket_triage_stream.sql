SELECT ticket_id, submitted_at, full_name AS customer_name, email AS customer_email, product, issue_type, subject,
       description, sentiment, COLUMNS('sentiment_score.*'), response_text, priority, priority_reasoning,
       count(*) OVER ticket AS archived,
       count(*) FILTER (priority = 'HIGH') OVER ticket AS alerts
FROM ({{triaged_submissions}})
WINDOW ticket AS (PARTITION BY ticket_id)
QUALIFY sequence_no = max(sequence_no) OVER ticket
