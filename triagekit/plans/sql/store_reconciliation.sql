WITH newest AS (
    SELECT * REPLACE (coalesce(customer_full_name, customer_name) AS customer_name)
    FROM ({{archived_text}})
    WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY modified_at DESC, object_key DESC) = 1
),
compared AS (
    SELECT ticket_id, object_key,
           list_filter(['submitted_at', 'customer_name', 'customer_email', 'product', 'issue_type', 'subject',
                        'description', 'sentiment', 'response_text', 'priority', 'priority_reasoning'],
                       lambda name: (to_json(item) ->> name) IS DISTINCT FROM (to_json(newest) ->> name)) AS unequal,
           CASE WHEN object_key IS NULL THEN 'only_current' WHEN item.ticket_id IS NULL THEN 'only_archive'
                ELSE 'differs' END AS finding
    FROM current_tickets AS item FULL JOIN newest USING (ticket_id)
)
SELECT ticket_id, finding, object_key, if(finding = 'differs', array_to_string(unequal, ','), NULL) AS differing
FROM compared
WHERE finding <> 'differs' OR len(unequal) > 0
