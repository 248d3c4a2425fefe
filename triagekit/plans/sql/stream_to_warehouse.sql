WITH archived AS (
    SELECT * REPLACE (list_transform([submitted_at], {{parse_time}})[1] AS submitted_at),
           first_name AS customer_first_name, last_name AS customer_last_name, full_name AS customer_full_name,
           email AS customer_email, arrived_at AS processed_at
    FROM ({{triaged_submissions}})
)
SELECT * FROM (SELECT {{ticket_columns}} FROM archived) WHERE COLUMNS(*) IS NOT NULL
