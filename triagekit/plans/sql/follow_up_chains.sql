WITH RECURSIVE tickets AS ({{latest_tickets}}),
links AS (
    SELECT child.ticket_id, parent.ticket_id AS parent_id
    FROM tickets AS child
    LEFT JOIN tickets AS parent
        ON parent.ticket_id = nullif(regexp_extract(child.description, 'TKT-[0-9]{8}-[0-9]+'), '')
       AND parent.submitted_at < child.submitted_at
),
chains AS (
    SELECT ticket_id, parent_id, ticket_id AS root_id, 0 AS depth FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT links.ticket_id, links.parent_id, root_id, depth + 1
    FROM links JOIN chains ON links.parent_id = chains.ticket_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS chain_tickets FROM chains
