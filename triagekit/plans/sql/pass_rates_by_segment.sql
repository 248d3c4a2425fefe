WITH grades AS ({{latest_grades}}),
segments AS (
    SELECT ticket_id, dimension, segment
    FROM ({{latest_tickets}}) UNPIVOT INCLUDE NULLS (segment FOR dimension IN (product, priority, sentiment))
)
SELECT dimension, segment, criterion, count(verdict) AS graded, count(*) FILTER (verdict) AS passed,
       100 * passed / nullif(graded, 0) AS percentage_true
FROM segments JOIN ({{verdicts}}) USING (ticket_id)
GROUP BY dimension, segment, criterion
