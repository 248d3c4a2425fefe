WITH replies AS ({{latest_tickets}}),
by_rule AS (WITH grades AS ({{rule_grades}}) SELECT ticket_id, criterion, verdict AS rule FROM ({{verdicts}})),
by_model AS (WITH grades AS ({{latest_grades}}) SELECT ticket_id, criterion, verdict AS model FROM ({{verdicts}}))
SELECT criterion,
       count(*) FILTER (rule AND model) AS both_true, count(*) FILTER (rule AND NOT model) AS rule_only,
       count(*) FILTER (NOT rule AND model) AS model_only, count(*) FILTER (NOT rule AND NOT model) AS both_false,
       (both_true + both_false) / nullif(count(model), 0) AS agreement
FROM by_rule JOIN by_model USING (ticket_id, criterion)
WHERE criterion <> 'response_appropriateness'
GROUP BY criterion
