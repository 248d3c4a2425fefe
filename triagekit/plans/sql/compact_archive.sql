SELECT object_key, customer_name IS NOT NULL AS legacy, processed_at::DATE AS processed_date, {{ticket_columns}}
FROM ({{archived_upgraded}})
WHERE record IS NOT NULL
