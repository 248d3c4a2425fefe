WITH archived AS ({{archived_typed}}),
windows AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 2 HOUR)) AS window_start FROM archived
)
SELECT window_start, count(object_key) AS files,
       count(object_key) - count(record) AS unreadable,
       count(*) FILTER (lenient) AS lenient_rows,
       coalesce(sum(nulls), 0)::BIGINT AS null_cells,
       count(*) FILTER (nulls = 0) AS complete_rows,
       CASE WHEN files = 0 THEN 'empty' WHEN null_cells > 0 THEN 'rejected' ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', files, 0) AS rows_written
FROM windows LEFT JOIN archived USING (window_start)
GROUP BY window_start
