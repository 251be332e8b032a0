SELECT e.path, a.*
FROM {{named_entries}} e JOIN {{name_assignments}} a ON a.file_name = e.file_name
WHERE e.stage = 'raw'
