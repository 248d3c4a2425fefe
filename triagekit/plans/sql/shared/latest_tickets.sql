-- Each ticket's last row in the warehouse.
SELECT *, nullif(lower(trim(customer_email, ' ')), '') AS customer
FROM processed_tickets
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY processed_at DESC) = 1
