WITH categories AS (SELECT product, arg_min(category, scenario_id) AS category FROM issue_catalog GROUP BY product)
SELECT (3 - grouping(category) - grouping(product) - grouping(issue_type))::INT AS depth, category, product, issue_type,
       count(*) AS tickets, count(*) FILTER (priority = 'HIGH') AS high_tickets, count(DISTINCT customer) AS customers
FROM ({{latest_tickets}}) LEFT JOIN categories USING (product)
GROUP BY ROLLUP (category, product, issue_type)
