SELECT {{ticket_columns}} FROM ({{archived_typed}}) WHERE nulls = 0
