SELECT upper(regexp_replace(server_name, @padding, '', 'g')) AS host FROM allowlist WHERE host <> ''
