-- The ticket files of the archive with typed scores and times, and their number of null fields.
WITH typed AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'sentiment_score%' AND name NOT IN ('submitted_at', 'processed_at')),
           list_transform([COLUMNS('sentiment_score.*')], {{parse_number}})[1] AS '\0',
           list_transform([COLUMNS('submitted_at|processed_at')], {{parse_time}})[1] AS '\0',
           files.ticket_id IS NOT NULL AND files.submitted_at IS NOT NULL AS lenient
    FROM ({{archived_text}}) AS files
)
SELECT *, 19 - list_count(json_array({{ticket_columns}})::VARCHAR[]) AS nulls
FROM typed
