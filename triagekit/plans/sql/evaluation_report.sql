WITH grades AS (SELECT * FROM reply_grades)
SELECT criterion, count(*) FILTER (verdict) AS true_count, count(*) FILTER (NOT verdict) AS false_count,
       round_even(true_count / nullif(true_count + false_count, 0) * 100 * 100, 0) / 100 AS percentage_true
FROM ({{verdicts}})
GROUP BY criterion
