SELECT ticket_id, count(*) AS row_count,
       count(DISTINCT processed_at) AS processings, count(DISTINCT submitted_at) AS submissions,
       CASE WHEN submissions > 1 THEN 'collision' WHEN processings > 1 THEN 'reprocessed' ELSE 'loaded_twice' END
           AS cause,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM processed_tickets
GROUP BY ticket_id
HAVING count(*) > 1
