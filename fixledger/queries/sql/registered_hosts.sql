SELECT upper(regexp_replace(object_name, @padding, '', 'g')) AS host FROM object_map WHERE host <> ''
