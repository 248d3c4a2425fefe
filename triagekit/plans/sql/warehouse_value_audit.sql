WITH checked AS (
    SELECT *, regexp_full_match(ticket_id, 'TKT-[0-9]{8}-[0-9]{4,}') AS well_formed,
           [sentiment_score_mixed, sentiment_score_negative, sentiment_score_neutral, sentiment_score_positive]
               AS scores,
           len(list_filter(scores, lambda score: score BETWEEN 0 AND 1)) = 4 AS in_range,
           list_position(['MIXED', 'NEGATIVE', 'NEUTRAL', 'POSITIVE'], sentiment) AS own
    FROM (SELECT DISTINCT * FROM processed_tickets)
),
problems AS (
    SELECT ticket_id, processed_at, unnest([
        CASE WHEN NOT well_formed THEN 'id_format' END,
        CASE WHEN well_formed AND ticket_id[5:12] <> strftime(submitted_at, '%Y%m%d') THEN 'id_day' END,
        CASE WHEN priority IS NULL OR priority NOT IN ('HIGH', 'MEDIUM', 'NORMAL') THEN 'priority_value' END,
        CASE WHEN own IS NULL THEN 'sentiment_value' END,
        CASE WHEN NOT in_range THEN 'score_range' END,
        CASE WHEN in_range AND abs(scores[1] + scores[2] + scores[3] + scores[4] - 1) > 0.01 THEN 'score_sum' END,
        CASE WHEN in_range AND list_max(scores) > scores[own] THEN 'label_score' END,
        CASE WHEN processed_at < submitted_at THEN 'time_order' END]) AS problem
    FROM checked
)
SELECT * FROM problems WHERE problem IS NOT NULL
