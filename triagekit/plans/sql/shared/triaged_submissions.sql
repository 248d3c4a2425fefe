-- Accepted submissions with sentiment, priority and reply by rule.
WITH scored AS ({{cue_sentiment}}), ranked AS ({{rule_priority}})
SELECT * FROM ({{drafted_replies}})
