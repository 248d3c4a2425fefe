SELECT * FROM ({{deadlines}})
