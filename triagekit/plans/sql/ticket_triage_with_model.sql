SELECT * FROM ({{model_outcomes}})
