WITH grades AS (SELECT * FROM reply_grades)
SELECT criterion, unnest([true, false]) AS verdict,
       unnest([count(*) FILTER (given.verdict), count(*) FILTER (NOT given.verdict)]) AS grades
FROM ({{verdicts}}) AS given
GROUP BY criterion
