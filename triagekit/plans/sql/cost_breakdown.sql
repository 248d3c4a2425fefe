WITH priced AS (
    SELECT product,
           unnest(['functions', 'language_model', 'stream', 'workflow', 'keyed_store', 'object_store', 'monitoring'])
               AS component,
           count(*) AS processings,
           count(*) * unnest([80, 3100, 120, 250, 20, 10, 30]) AS cost_micro_usd
    FROM (SELECT DISTINCT * FROM processed_tickets)
    GROUP BY product
)
SELECT *, printf('$%d.%03d', (cost_micro_usd + 500) // 1000000, (cost_micro_usd + 500) // 1000 % 1000) AS cost_label
FROM priced
