-- One row per target, with its normalised name, what is wrong with that name, and its map id.
WITH pieces AS (
    SELECT raw_finding_id,
           generate_subscripts(string_split(affected_targets, ';'), 1)::INT AS target_pos,
           trim(unnest(string_split(affected_targets, ';')), ' ') AS target
    FROM raw_findings
), names AS (
    SELECT *,
           if(substr(target, 2, 1) = ':', target, trim(split_part(target, ':', 1), ' ')) AS before_colon,
           upper(trim(split_part(before_colon, '\', 1), ' ')) AS qualified,
           qualified LIKE '%.CORP.EXAMPLE' AS at_home,
           if(at_home, trim(replace(qualified, '.CORP.EXAMPLE', ''), ' '), qualified) AS normalized_object
    FROM pieces
    WHERE target <> ''
)
SELECT raw_finding_id, target_pos, target, at_home, normalized_object,
       CASE WHEN length(normalized_object) < 3 THEN 'too_short'
            WHEN NOT regexp_full_match(normalized_object, '[A-Z0-9-]+') THEN 'bad_characters'
            WHEN normalized_object LIKE '%DB' THEN 'database_name'
       END AS defect,
       (SELECT min(object_map_id) FROM object_map WHERE upper(object_name) = normalized_object) AS map_id
FROM names
