SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS records,
       count(*) FILTER (lag_us IS NULL) AS no_time,
       count(*) FILTER (lag_us < 0) AS ahead,
       count(*) FILTER (lag_us BETWEEN 0 AND 60e6) AS on_time,
       count(*) FILTER (lag_us > 60e6 AND lag_us <= 3600e6) AS late,
       count(*) FILTER (lag_us > 3600e6) AS very_late,
       max(lag_us) AS max_lag_us
FROM (
    SELECT arrived_at, epoch_us(arrived_at) - epoch_us(list_transform([submitted_at], {{parse_time}})[1]) AS lag_us
    FROM ({{submissions}})
)
GROUP BY hour_start
