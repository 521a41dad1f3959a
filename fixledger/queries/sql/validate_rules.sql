WITH judged AS (
    SELECT raw_finding_id, unnest([
        ('priority_whole', 'issue_priority', NOT regexp_full_match(issue_priority, '(-?\d+)?')),
        (
            'priority_range', 'issue_priority',
            NOT regexp_full_match(issue_priority, '(0*\d\d?(\.\d+)?|0*100(\.0+)?)?')
        ),
        (
            'due_date_range', 'due_date',
            due_date <> ''
                AND (NOT regexp_full_match(due_date, '202[45]-\d\d-\d\d') OR try_cast(due_date AS DATE) IS NULL)
        ),
        ('load_time', 'raw_load_time', hour(raw_load_time) = 2),
        ('notes_length', 'notes', length(notes) > 2000),
        ('status_list', 'status', upper(status) NOT IN ('', 'OPEN', 'IN PROGRESS', 'RESOLVED', 'DEFERRED')),
        ('severity_list', 'severity', NOT list_contains(@severity_levels, coalesce(upper(severity), ''))),
        ('critical_owner', 'owner', upper(severity) = 'CRITICAL' AND coalesce(owner, '') = '')
    ]) AS rule
    FROM raw_findings
)
SELECT raw_finding_id, rule[1] AS rule_name, rule[2] AS column_name FROM judged WHERE rule[3]
