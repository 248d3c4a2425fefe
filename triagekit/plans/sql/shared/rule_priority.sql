-- The rows of "scored" with their impact, priority and reason.
WITH worded AS (SELECT *, list_transform([subject, description], {{spaced_words}}) AS words FROM scored),
judged AS (
    SELECT * EXCLUDE (words),
           CASE WHEN regexp_matches(words[1] || '|' || words[2],
                    ' (security  incident|breach|revenue|financial  loss|business  continuity|cancel\w*  our  contract) ')
                    THEN 'SEVERE'
                WHEN regexp_matches(words[1] || '|' || words[2], ' (production|outage|unavailable|customer  facing) ')
                    THEN 'PRODUCTION'
                WHEN regexp_matches(words[1] || '|' || words[2],
                    ' (config\w*|performance|timeouts?|timing  out|errors?|fail\w*|workaround) ')
                    THEN 'TECHNICAL'
                ELSE 'INFO' END AS impact,
           sentiment = 'NEGATIVE'
               AND regexp_matches(words[2], ' (outrageous|unacceptable|immediately|switching  providers) ') AS angry
    FROM worded
)
SELECT * EXCLUDE (angry),
       CASE WHEN angry THEN 'HIGH'
            WHEN impact = 'INFO' THEN 'NORMAL'
            WHEN sentiment = 'POSITIVE' THEN if(impact = 'TECHNICAL', 'NORMAL', 'MEDIUM')
            WHEN impact = 'SEVERE' OR (impact = 'PRODUCTION' AND sentiment = 'NEGATIVE') THEN 'HIGH'
            ELSE 'MEDIUM' END AS priority,
       concat('Sentiment is ', sentiment, ' and impact is ', impact, '.',
              if(angry, ' The customer uses strong language.', '')) AS priority_reasoning
FROM judged
