SELECT task, date_trunc('hour', called_at) AS hour_start, count(*) AS calls, count(error_code) AS errors,
       count(*) FILTER (error_code IN ('service', 'runtime', 'client', 'throttled')) AS retryable_errors,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens, coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       count(*) FILTER (output_tokens >= CASE task WHEN 'reply' THEN 1000 WHEN 'grade' THEN 200
           WHEN 'ticket' THEN 500 END)
           AS at_limit
FROM model_calls
GROUP BY task, hour_start
