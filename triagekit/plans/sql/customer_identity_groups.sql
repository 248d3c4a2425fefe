WITH RECURSIVE contacts AS (
    SELECT * FROM (SELECT nullif(lower(trim(COLUMNS('^(email|full_name|company)$'), ' ')), '') AS '\0'
    FROM ({{flat_documents}}))
    WHERE email IS NOT NULL
),
names AS (SELECT DISTINCT * FROM contacts),
links AS (SELECT DISTINCT one.email, other.email AS linked
    FROM names AS one JOIN names AS other USING (full_name, company)),
reach AS (
    SELECT email, email AS reached FROM contacts
    UNION
    SELECT reach.email, linked FROM reach JOIN links ON links.email = reached
),
addresses AS (
    SELECT * FROM (SELECT email, min(reached) AS group_email FROM reach GROUP BY email)
    JOIN (SELECT email, count(*) AS executions FROM contacts GROUP BY email) USING (email)
)
SELECT email, group_email, count(*) OVER members AS group_addresses, (sum(executions) OVER members)::BIGINT
           AS group_documents
FROM addresses
WINDOW members AS (PARTITION BY group_email)
