WITH texts AS (
    SELECT assessment_id, column_name, coalesce(regexp_replace(cell, @padding, '', 'g'), '') AS text
    FROM raw_findings UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (raw_finding_id, raw_load_time, assessment_id)))
    )
), classes AS (
    SELECT *, CASE
        WHEN text = '' THEN NULL
        WHEN upper(text) IN ('TRUE', 'FALSE') THEN 'bool'
        WHEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL THEN 'int'
        WHEN regexp_full_match(text, '[+-]?\d[\d,]*(\.\d+)?([eE][+-]?\d+)?') THEN 'double'
        WHEN @typed_date IS NOT NULL THEN 'datetime'
        ELSE 'string'
    END AS kind
    FROM texts
)
SELECT assessment_id, column_name, count(*) FILTER (kind IS NULL) AS blank_count,
       count(*) FILTER (kind = 'bool') AS bool_count,
       count(*) FILTER (kind = 'int') AS int_count,
       count(*) FILTER (kind = 'double') AS double_count,
       count(*) FILTER (kind = 'datetime') AS datetime_count,
       count(*) FILTER (kind = 'string') AS string_count,
       CASE WHEN count(DISTINCT kind) <= 1 THEN min(kind)
            WHEN int_count + double_count = count(kind) THEN 'double'
            ELSE 'string'
       END AS inferred_type
FROM classes
GROUP BY assessment_id, column_name
