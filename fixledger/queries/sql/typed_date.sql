-- The column "text" read as a date in one of the accepted forms.
CASE
    WHEN regexp_matches(text, '0000') THEN NULL
    WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')
        THEN try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S'])
    WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d)?')
        THEN try_strptime(text, ['%m/%d/%Y', '%m/%d/%Y %H:%M'])
    WHEN regexp_full_match(text, '[A-Za-z]{3} \d\d?, \d{4}') THEN try_strptime(text, '%b %d, %Y')
END
