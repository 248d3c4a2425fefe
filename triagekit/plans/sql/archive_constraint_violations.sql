SELECT object_key, column_name, if(characters > allowed, 'too_many_characters', 'too_many_bytes') AS violation,
       if(characters > allowed, characters, bytes)::INT AS measured, allowed
FROM ({{overlong_values}})
UNION ALL
SELECT object_key, column_name, 'not_null', NULL, NULL
FROM (SELECT object_key, ticket_id, submitted_at::VARCHAR AS submitted_at FROM ({{archived_typed}})
    WHERE record IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (ticket_id, submitted_at))
WHERE value IS NULL
