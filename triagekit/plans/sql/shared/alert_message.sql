concat('HIGH priority ticket detected ', ticket_id, ' submitted at ', submitted_at, ': ', priority_reasoning)
