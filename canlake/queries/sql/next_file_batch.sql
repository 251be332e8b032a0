SELECT (row_number() OVER (ORDER BY file_name, path))::INTEGER AS batch_position, path, file_name, size
FROM {{unprocessed_files}}
WHERE next_stage = 'extracted' AND size > 4096 AND file_name LIKE '%_can.asc'
QUALIFY batch_position <= 25
