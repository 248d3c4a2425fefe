WITH fields AS (SELECT object_key, modified_at, record, unnest(json_keys(record)) AS field_name
    FROM ({{archived_text}}))
SELECT modified_at::DATE AS modified_date, field_name,
       CASE json_type(record, '$."' || field_name || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(DISTINCT object_key) AS files, min(modified_at) AS first_seen, max(modified_at) AS last_seen,
       field_name IN (SELECT column_name FROM (DESCRIBE processed_tickets)) AS expected
FROM fields
GROUP BY 1, 2, 3
