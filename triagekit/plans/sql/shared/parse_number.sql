-- A function from decimal text to a double.
lambda digits: CASE WHEN regexp_full_match(digits, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    THEN try_cast(digits AS DOUBLE) END
