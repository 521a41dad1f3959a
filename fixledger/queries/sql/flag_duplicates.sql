SELECT raw_finding_id,
       if(issue_name <> '', count(*) OVER (PARTITION BY upper(issue_name)), NULL) AS name_copies,
       CASE WHEN name_copies = 1 THEN 'unique' WHEN name_copies > 1 THEN 'duplicate' END AS name_flag,
       if(affected_targets <> '', count(*) OVER (PARTITION BY upper(affected_targets)), NULL)
           AS targets_copies,
       CASE WHEN targets_copies = 1 THEN 'unique' WHEN targets_copies > 1 THEN 'duplicate' END AS targets_flag
FROM raw_findings
