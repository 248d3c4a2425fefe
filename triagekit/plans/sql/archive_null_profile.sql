WITH before AS (
    SELECT object_key, window_start, column_name, raw
    FROM ({{archived_text}}) UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({{ticket_columns}}))
),
after AS (
    SELECT object_key, column_name, typed
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({{archived_typed}}))
    UNPIVOT INCLUDE NULLS (typed FOR column_name IN ({{ticket_columns}}))
)
SELECT window_start, column_name, count(*) AS files,
       count(*) FILTER (raw IS NULL) AS missing,
       count(*) FILTER (raw IS NOT NULL AND typed IS NULL) AS unconvertible,
       missing + unconvertible AS null_count
FROM before JOIN after USING (object_key, column_name)
GROUP BY window_start, column_name
