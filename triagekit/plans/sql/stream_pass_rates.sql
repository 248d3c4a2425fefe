WITH grades AS (SELECT * FROM reply_grades)
SELECT graded_at::DATE AS graded_date, criterion, count(verdict) AS graded, count(*) FILTER (verdict) AS passed,
       100 * passed / nullif(graded, 0) AS percentage_true
FROM ({{verdicts}})
GROUP BY graded_date, criterion
