-- The known severities, from the worst.
['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFORMATIONAL']
