WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY processed_at)
              - row_number() OVER (PARTITION BY ticket_id, priority ORDER BY processed_at) AS island
    FROM (SELECT DISTINCT ticket_id, processed_at, priority FROM processed_tickets)
)
SELECT ticket_id, (row_number() OVER periods)::INT AS period_no, priority, min(processed_at) AS valid_from,
       lead(min(processed_at)) OVER periods AS valid_to, count(*) AS processings
FROM numbered
GROUP BY ticket_id, priority, island
WINDOW periods AS (PARTITION BY ticket_id ORDER BY min(processed_at))
