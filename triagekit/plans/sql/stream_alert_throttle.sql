WITH RECURSIVE alerts AS (
    SELECT execution_id, product, ticket_id, processed_at,
           row_number() OVER (PARTITION BY product ORDER BY processed_at, execution_id) AS position
    FROM ({{flat_documents}})
    WHERE priority = 'HIGH'
),
decisions AS (
    SELECT product, position, {execution_id: execution_id, ticket_id: ticket_id, processed_at: processed_at} AS sent
    FROM alerts
    WHERE position = 1
    UNION ALL
    SELECT alerts.product, alerts.position,
           if(processed_at >= sent.processed_at + INTERVAL 30 MINUTE,
              {execution_id: execution_id, ticket_id: ticket_id, processed_at: processed_at}, sent)
    FROM decisions
    JOIN alerts ON alerts.product IS NOT DISTINCT FROM decisions.product AND alerts.position = decisions.position + 1
)
SELECT sent.execution_id, product, sent.ticket_id, sent.processed_at, count(*) - 1 AS held_back
FROM decisions
GROUP BY ALL
