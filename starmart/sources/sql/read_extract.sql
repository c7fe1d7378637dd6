SELECT nullif(COLUMNS(*)::VARCHAR, '') AS "\0" FROM source_extract
