WITH weekly AS (
    SELECT date_trunc('week', submitted_at)::DATE AS week_start, product, issue_type,
           count(*) AS tickets, count(*) FILTER (priority = 'HIGH') AS high_tickets
    FROM ({{latest_tickets}})
    WHERE product IS NOT NULL AND issue_type IS NOT NULL
    GROUP BY ALL
),
previous AS (SELECT week_start + 7 AS week_start, product, issue_type, tickets AS before FROM weekly)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY tickets DESC, product, issue_type))::INT
           AS issue_rank,
       product, issue_type, tickets, high_tickets, coalesce(before, 0) AS previous_tickets
FROM weekly LEFT JOIN previous USING (week_start, product, issue_type)
QUALIFY issue_rank <= 10
