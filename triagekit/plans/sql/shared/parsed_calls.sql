-- Model calls with the JSON between the outer braces of their completion, line breaks in strings escaped.
WITH mended AS (
    SELECT *, array_to_string(list_transform(
               regexp_extract_all(regexp_extract(completion, '(?s)\{.*\}'), '(?s)"(?:[^"\\]|\\.)*"|[^"]+|"'),
               lambda piece: if(piece[1] = '"', replace(replace(piece, chr(10), '\n'), chr(13), '\r'), piece)), '')
                   AS span
    FROM model_calls
),
parsed AS (SELECT *, CASE WHEN json_valid(span) THEN span END AS answer FROM mended)
SELECT *, CASE WHEN json_type(answer, '$.output') = 'OBJECT' THEN answer -> 'output' END AS output FROM parsed
