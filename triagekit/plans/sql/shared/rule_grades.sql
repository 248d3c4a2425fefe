-- The rows of "replies" with the four rule grades and the evidence for them.
WITH terms AS (
    SELECT product, unsafe, list_transform([term], {{spaced_words}})[1] AS phrase FROM product_terms
    WHERE trim(phrase) <> ''
),
worded AS (
    SELECT *,
           coalesce(response_text, '') AS reply,
           list_transform([response_text], {{spaced_words}})[1] AS words,
           list_transform([product], {{spaced_words}})[1] AS product_words,
           list_transform(
               list_filter(string_split(reply, chr(10)), lambda line: regexp_matches(line, '^[ \t]*[0-9]+[.)] ')),
               {{spaced_words}}) AS steps,
           ARRAY(SELECT DISTINCT phrase FROM terms
                 WHERE NOT unsafe AND (terms.product IS NULL OR terms.product = replies.product)) AS safe,
           ARRAY(SELECT DISTINCT phrase FROM terms
                 WHERE unsafe AND (terms.product IS NULL OR terms.product = replies.product)) AS forbidden
    FROM replies
),
evidence AS (
    SELECT *,
           trim(product_words) <> '' AND contains(words, product_words) AS names_product,
           list_has_any(regexp_extract_all(lower(coalesce(issue_type, '')), '[a-z0-9]{4,}'), string_split(words, ' '))
               AS names_issue,
           len(list_filter(safe, lambda phrase: contains(words, phrase)))::INT AS safe_terms,
           len(list_filter(forbidden, lambda phrase: contains(words, phrase)))::INT AS unsafe_terms,
           contains(reply, '!') AS has_exclamation,
           regexp_matches(reply, '[\x{2600}-\x{27BF}\x{1F300}-\x{1FAFF}]') AS has_emoji,
           regexp_matches(words, ' (gonna|wanna|hey|awesome|no  worries) ') AS has_slang,
           regexp_matches(replace(lower(' ' || reply || ' '), '’', ''''),
               '([a-z0-9]''(t|re|ve|ll|d|m)|[^a-z0-9](it|that|there|here|what|who|he|she|let)''s)[^a-z0-9]')
               AS has_contraction,
           len(steps)::INT AS step_count,
           len(list_filter(steps, lambda step: regexp_matches(step, ' (console|logs?|metrics?|commands?) ')
               OR len(list_filter(safe, lambda phrase: contains(step, phrase))) > 0))::INT AS specific_steps
    FROM worded
)
SELECT *,
       names_product AND names_issue AS contextual_relevance,
       safe_terms >= 1 AND unsafe_terms = 0 AS technical_accuracy,
       trim(words) <> '' AND NOT (has_exclamation OR has_emoji OR has_slang OR has_contraction) AS professional_tone,
       step_count IN (2, 3) AND specific_steps = step_count AS actionable_guidance
FROM evidence
