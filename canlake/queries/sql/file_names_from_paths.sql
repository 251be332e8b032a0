SELECT path, file_name FROM {{named_entries}}
