WITH days AS (
    SELECT product, submitted_at::DATE AS submitted_date, count(*) AS tickets,
           count(*) FILTER (sentiment = 'NEGATIVE') AS negative_tickets,
           avg(sentiment_score_negative) FILTER (sentiment_score_negative BETWEEN 0 AND 1) AS mean_negative_score
    FROM ({{latest_tickets}})
    WHERE product IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(tickets) OVER week)::BIGINT AS tickets_7d, sum(negative_tickets) OVER week / tickets_7d
           AS negative_share_7d
FROM days
WINDOW week AS (PARTITION BY product ORDER BY submitted_date RANGE INTERVAL 6 DAY PRECEDING)
