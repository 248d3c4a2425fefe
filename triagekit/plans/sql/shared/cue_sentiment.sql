-- Accepted submissions with the sentiment of their cue phrases.
WITH worded AS (SELECT *, list_transform([description], {{spaced_words}})[1] AS words FROM ({{submissions}})),
weighed AS (
    SELECT * EXCLUDE (words),
           3 * len(regexp_extract_all(words, ' (outrageous|unacceptable|immediately|switching  providers) '))
           + 2 * len(regexp_extract_all(words, ' (hoped  for  better|a  bit  puzzled|not  quite  right) ')) AS n,
           3 * len(regexp_extract_all(words, ' (excellent|love|transformed|amazing|perfect) '))
           + 2 * len(regexp_extract_all(words, ' (generally  pleased|works  well|small  question|minor) ')) AS p,
           least(n, p) AS m
    FROM worded
)
SELECT * EXCLUDE (n, p, m),
       CASE greatest(2 * m, n - m, p - m, 1)
           WHEN 2 * m THEN 'MIXED' WHEN n - m THEN 'NEGATIVE' WHEN p - m THEN 'POSITIVE' ELSE 'NEUTRAL'
       END AS sentiment,
       2 * m / (n + p + 1) AS sentiment_score_mixed,
       (n - m) / (n + p + 1) AS sentiment_score_negative,
       1 / (n + p + 1) AS sentiment_score_neutral,
       (p - m) / (n + p + 1) AS sentiment_score_positive
FROM weighed
