WITH submissions AS ({{submissions}}),
kept AS (
    SELECT ticket_id, sequence_no, arrived_at, subject, description
    FROM submissions
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY sequence_no) = 1
)
SELECT kept.*, count(*) - 1 AS resends, count(*) FILTER (submissions.description <> kept.description) AS changed_resends
FROM kept JOIN submissions USING (ticket_id)
GROUP BY ALL
