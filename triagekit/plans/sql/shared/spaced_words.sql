-- A function from text to its words, each with a space of its own on either side.
lambda passage: ' ' || array_to_string(regexp_extract_all(lower(coalesce(passage, '')), '[a-z0-9]+'), '  ') || ' '
