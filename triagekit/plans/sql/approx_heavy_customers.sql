SELECT nullif(lower(trim(customer_email, ' ')), '') AS customer, count(*) AS estimated_rows,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM processed_tickets
WHERE trim(customer_email, ' ') <> ''
GROUP BY 1
QUALIFY estimated_rows * 1000 >= total_rows * 4
