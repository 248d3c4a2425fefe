SELECT week_start, sentiment,
       count(*) FILTER (priority = 'CRITICAL') AS critical, count(*) FILTER (priority = 'HIGH') AS high,
       count(*) FILTER (priority = 'MEDIUM') AS medium, count(*) FILTER (priority = 'NORMAL') AS normal,
       count(*) FILTER (priority IS NULL OR priority NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'NORMAL')) AS other,
       count(*) AS tickets, (critical + high) / tickets AS urgent_share
FROM (
    SELECT date_trunc('week', submitted_at)::DATE AS week_start,
           upper(trim(sentiment, ' ')) AS sentiment, upper(trim(priority, ' ')) AS priority
    FROM ({{latest_tickets}})
)
GROUP BY week_start, sentiment
