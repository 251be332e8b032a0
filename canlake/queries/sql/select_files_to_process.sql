SELECT u.path, a.*
FROM {{unprocessed_files}} u JOIN {{name_assignments}} a ON a.file_name = u.file_name
WHERE next_stage = 'extracted' AND size > 0 AND ends_with(u.file_name, '.asc')
