SELECT file_name, modified_at, content FROM landing_files
