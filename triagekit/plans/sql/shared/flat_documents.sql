-- Each workflow document once, with flat columns.
SELECT DISTINCT execution_id, processed_at,
       ticket.ticketId AS ticket_id, ticket.submittedAt AS submitted_at, ticket.data.subject, ticket.data.description,
       unnest(ticket.data.customer_contact_information), unnest(ticket.data.product_issue_information),
       sentiment_result.Sentiment AS sentiment, sentiment_result.SentimentScore AS scores,
       reply.response AS response_text, reply.priority, reply.priority_reasoning
FROM workflow_documents
