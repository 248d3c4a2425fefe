-- The rows of "ranked" with a reply from their playbook.
WITH playbooks AS (
    SELECT product, issue_type, scenario_id, list_filter(playbook, lambda step: step IS NOT NULL)[:3] AS known_steps
    FROM issue_catalog
    WHERE len(known_steps) >= 2
    QUALIFY row_number() OVER (PARTITION BY product, issue_type ORDER BY scenario_id) = 1
),
prepared AS (
    SELECT *, {{contact_window}} AS promised_window,
           coalesce(known_steps, ['Open the console and check the status of the affected resource.',
                                  'Search the service logs for errors around the time the problem began.',
                                  'Compare the current metrics with those of a normal day.']) AS steps
    FROM ranked LEFT JOIN playbooks USING (product, issue_type)
)
SELECT *, concat_ws(repeat(chr(10), 2),
    concat('Dear ', coalesce(nullif(full_name, ''), 'customer'), ','),
    concat(CASE sentiment
               WHEN 'NEGATIVE' THEN 'We are sorry, and we apologize for the trouble this has caused.'
               WHEN 'MIXED' THEN 'Thank you for telling us both what works and what does not.'
               WHEN 'POSITIVE' THEN 'Thank you for your kind words.'
               ELSE 'Thank you for getting in touch.' END,
           ' We have read your report', ' on ' || product, ' concerning ' || issue_type, '.'),
    concat_ws(chr(10), 'Please try the following:', '1. ' || steps[1], '2. ' || steps[2], '3. ' || steps[3]),
    'Please send us any error messages, the affected resources and the time at which this began.',
    concat('A specialist will contact you', ' within ' || promised_window, '.'),
    concat_ws(chr(10), 'Kind regards,', 'Support Desk', 'Ticket ' || ticket_id)) AS response_text
FROM prepared
