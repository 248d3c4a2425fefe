WITH valid AS (
    SELECT * FROM ({{archived_upgraded}})
    WHERE ticket_id IS NOT NULL AND submitted_at IS NOT NULL AND processed_at IS NOT NULL
      AND object_key NOT IN (SELECT object_key FROM ({{overlong_values}}) WHERE characters > allowed)
)
SELECT {{ticket_columns}}
FROM (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM processed_tickets)
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY processed_at DESC, object_key DESC NULLS LAST) = 1
