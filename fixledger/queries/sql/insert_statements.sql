SELECT raw_finding_id,
       'INSERT INTO raw.findings ([category], [severity], [issue_name], [affected_targets], [status], '
       || '[impact], [ease_of_implementation], [urgency], [issue_priority], [due_date], [owner], [notes]) '
       || 'Values('
       || array_to_string([
           if(cell <> '', '''' || replace(cell, '''', '''''') || '''', 'NULL')
           FOR cell IN [
               category, severity, issue_name, affected_targets, status, impact, ease_of_implementation,
               urgency, issue_priority, due_date, owner, notes
           ]
       ], ', ')
       || ');' AS insert_text
FROM raw_findings
