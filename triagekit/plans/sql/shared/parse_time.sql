-- A function from ISO 8601 text to a UTC time.
lambda iso: CASE WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
    THEN make_timestamp(epoch_us(try_cast(
        if(regexp_matches(iso, '(Z|[+-]\d\d:\d\d)$'), iso, iso || 'Z') AS TIMESTAMPTZ))) END
