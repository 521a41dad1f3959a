-- The table "cells" with its eight tracking columns cleaned.
SELECT * REPLACE (
    nullif(regexp_replace(level_of_effort, @padding, '', 'g'), '') AS level_of_effort,
    nullif(regexp_replace(assigned_to, @padding, '', 'g'), '') AS assigned_to,
    nullif(regexp_replace(notes, @padding, '', 'g'), '') AS notes,
    nullif(regexp_replace(exception, @padding, '', 'g'), '') AS exception,
    nullif(regexp_replace(exception_notes, @padding, '', 'g'), '') AS exception_notes,
    nullif(regexp_replace(exception_proof, @padding, '', 'g'), '') AS exception_proof,
    (
        SELECT @typed_date
        FROM (SELECT nullif(regexp_replace(start_date, @padding, '', 'g'), '1900-01-01') AS text)
    ) AS start_date,
    (
        SELECT @typed_date
        FROM (SELECT nullif(regexp_replace(end_date, @padding, '', 'g'), '1900-01-01') AS text)
    ) AS end_date
)
FROM cells
