WITH first_rows AS (
    SELECT submitted_at::DATE AS submitted_date, priority, epoch_us(processed_at) - epoch_us(submitted_at) AS latency
    FROM processed_tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY processed_at) = 1
),
grouped AS (
    SELECT submitted_date, priority, count(*) AS tickets, count(*) FILTER (latency < 0) AS clock_errors,
           list(latency ORDER BY latency) FILTER (latency >= 0) AS rising
    FROM first_rows
    GROUP BY ALL
)
SELECT * EXCLUDE (rising),
       rising[ceil(len(rising) * 50 / 100)::INT] AS p50_us, rising[ceil(len(rising) * 95 / 100)::INT] AS p95_us,
       rising[ceil(len(rising) * 99 / 100)::INT] AS p99_us, rising[-1] AS max_us
FROM grouped
