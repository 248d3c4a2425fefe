WITH hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', submitted_at), contact_by, INTERVAL 1 HOUR)) AS hour_start
    FROM ({{deadlines}})
)
SELECT priority, hour_start, count(*) AS open_tickets,
       count(*) FILTER (contact_by <= hour_start + INTERVAL 1 HOUR) AS due_within_hour,
       min(submitted_at) AS oldest_submitted_at
FROM hours
WHERE submitted_at <= hour_start AND contact_by > hour_start
GROUP BY priority, hour_start
