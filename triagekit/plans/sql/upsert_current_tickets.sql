WITH written AS (
    SELECT *, full_name AS customer_name, email AS customer_email, scores AS sentiment_score
    FROM ({{flat_documents}})
    WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY processed_at DESC, execution_id DESC) = 1
)
SELECT ticket_id, submitted_at, customer_name, customer_email, product, issue_type, subject, description, sentiment,
       sentiment_score.Mixed AS sentiment_score_mixed, sentiment_score.Negative AS sentiment_score_negative,
       sentiment_score.Neutral AS sentiment_score_neutral, sentiment_score.Positive AS sentiment_score_positive,
       response_text, priority, priority_reasoning
FROM (SELECT * FROM written UNION ALL BY NAME SELECT * FROM current_tickets ANTI JOIN written USING (ticket_id))
