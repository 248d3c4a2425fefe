-- Each ticket with its contact window, counting business days off a list of the days that follow.
WITH dated AS (
    SELECT *, list_filter(list_transform(range(10), lambda n: submitted_at + to_days(n::INT)),
                          lambda moment: isodow(moment) <= 5) AS workdays
    FROM ({{latest_tickets}})
)
SELECT ticket_id, priority, submitted_at, {{contact_window}} AS promised_window,
       CASE priority WHEN 'HIGH' THEN submitted_at + INTERVAL 2 HOUR
                     WHEN 'MEDIUM' THEN workdays[2] WHEN 'NORMAL' THEN workdays[3] END AS contact_from,
       CASE priority WHEN 'HIGH' THEN submitted_at + INTERVAL 4 HOUR
                     WHEN 'MEDIUM' THEN workdays[3] WHEN 'NORMAL' THEN workdays[4] END AS contact_by
FROM dated
