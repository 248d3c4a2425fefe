WITH issues AS (
    SELECT product, submitted_at::DATE AS submitted_date, issue_type, count(*) AS reports
    FROM ({{latest_tickets}})
    WHERE product IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT product, submitted_date, sum(reports)::BIGINT AS tickets,
           first(issue_type ORDER BY reports DESC, issue_type) FILTER (issue_type IS NOT NULL) AS top_issue_type
    FROM issues
    GROUP BY ALL
)
SELECT product, submitted_date, tickets, coalesce(sum(tickets) OVER before, 0) / 14 AS baseline, top_issue_type
FROM days
WINDOW before AS (
    PARTITION BY product ORDER BY submitted_date RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY tickets >= 5 AND tickets > 3 * baseline AND submitted_date >= min(submitted_date) OVER () + 14
