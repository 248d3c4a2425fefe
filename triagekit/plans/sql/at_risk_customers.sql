WITH ordered AS (
    SELECT customer, submitted_at, sentiment, count(*) OVER (PARTITION BY customer) AS tickets,
           row_number() OVER timeline AS position,
           count(*) FILTER (sentiment IS DISTINCT FROM 'NEGATIVE') OVER timeline AS breaks
    FROM ({{latest_tickets}})
    WHERE customer IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer ORDER BY submitted_at, ticket_id)
),
streaks AS (
    SELECT customer, tickets, breaks, count(*) AS streak, min(submitted_at) AS started_at, max(position)
               AS last_position
    FROM ordered
    WHERE sentiment = 'NEGATIVE'
    GROUP BY ALL
)
SELECT customer, tickets, max(streak) AS longest_streak, first(started_at ORDER BY streak DESC, breaks)
           AS streak_started_at,
       max(if(last_position = tickets, streak, 0)) AS current_streak
FROM streaks
GROUP BY customer, tickets
HAVING max(streak) >= 3
