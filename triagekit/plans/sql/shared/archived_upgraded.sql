-- Typed ticket files in which the older name field stands in for a missing full name.
SELECT * REPLACE (coalesce(customer_full_name, customer_name) AS customer_full_name) FROM ({{archived_typed}})
