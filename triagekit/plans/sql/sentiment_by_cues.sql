SELECT sequence_no, ticket_id, sentiment, COLUMNS('sentiment_score.*') FROM ({{cue_sentiment}})
