SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY object_key))::INT AS file_rank, object_key,
       count(*) OVER (PARTITION BY window_start) AS files, greatest(files - 10, 0) AS more_files
FROM ({{archived_text}})
QUALIFY file_rank <= 10
