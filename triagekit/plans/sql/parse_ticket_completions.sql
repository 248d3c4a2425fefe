WITH tickets AS (
    SELECT call_id, answer, output,
           output ->> '$.subject' AS subject,
           output ->> '$.description' AS description,
           output ->> '$.customer_contact_information.first_name' AS first_name,
           output ->> '$.customer_contact_information.last_name' AS last_name,
           output ->> '$.customer_contact_information.full_name' AS full_name,
           output ->> '$.customer_contact_information.email' AS email,
           output ->> '$.customer_contact_information.company' AS company,
           output ->> '$.product_issue_information.product' AS product,
           output ->> '$.product_issue_information.issue_type' AS issue_type
    FROM ({{parsed_calls}})
    WHERE task = 'ticket' AND error_code IS NULL
)
SELECT call_id,
       CASE WHEN answer IS NULL THEN 'bad_json'
            WHEN output IS NULL THEN 'no_output'
            WHEN list_count([subject, description, first_name, last_name, full_name, email, company, product,
                issue_type]) < 9
                THEN 'missing_field'
            ELSE 'parsed' END AS outcome,
       * EXCLUDE (call_id, answer, output)
FROM tickets
