SELECT sequence_no, ticket_id, priority, response_text
FROM ({{triaged_submissions}})
WHERE sequence_no IN (SELECT sequence_no FROM ({{model_outcomes}}) WHERE outcome <> 'stored')
