WITH grades AS (SELECT * FROM reply_grades WHERE ticket_id IS NOT NULL),
tallies AS (
    SELECT criterion, count(*) FILTER (verdict) AS passes, count(*) FILTER (NOT verdict) AS fails
    FROM ({{verdicts}})
    WHERE criterion <> 'response_appropriateness'
    GROUP BY criterion, ticket_id
)
SELECT criterion, count(*) FILTER (passes + fails >= 2) AS regraded_tickets,
       count(*) FILTER (passes > 0 AND fails > 0) AS flipped_tickets,
       sum((passes + fails) * (passes + fails - 1) // 2)::BIGINT AS pairs,
       sum(passes * (passes - 1) // 2 + fails * (fails - 1) // 2)::BIGINT AS agreeing_pairs,
       agreeing_pairs / nullif(pairs, 0) AS agreement
FROM tallies
GROUP BY criterion
