SELECT {{ticket_columns}} FROM ({{archived_typed}}) QUALIFY sum(nulls) OVER (PARTITION BY window_start) = 0
