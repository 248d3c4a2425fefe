WITH windowed AS (
    SELECT product, ticket_id, time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM ({{submissions}})
    WHERE product IS NOT NULL
),
categories AS (SELECT product, arg_min(category, scenario_id) AS category FROM issue_catalog GROUP BY product)
SELECT product, window_start, category, count(*) AS records, count(DISTINCT ticket_id) AS tickets
FROM windowed LEFT JOIN categories USING (product)
GROUP BY ALL
HAVING count(*) >= 3
