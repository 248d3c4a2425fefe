WITH marked AS (
    SELECT *, arrived_at - lag(arrived_at) OVER (PARTITION BY customer ORDER BY arrived_at) > INTERVAL 30 MINUTE
               AS opens
    FROM (SELECT lower(trim(email, ' ')) AS customer, arrived_at, product FROM ({{submissions}}))
    WHERE customer <> ''
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer ORDER BY arrived_at) AS visit FROM marked)
SELECT customer, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       count(*) AS records, count(DISTINCT product) AS products
FROM numbered
GROUP BY customer, visit
