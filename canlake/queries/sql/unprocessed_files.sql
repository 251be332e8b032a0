WITH entries AS (SELECT * FROM {{named_entries}} WHERE file_name NOT IN ('_SUCCESS', '_delta_log'))
SELECT path, file_name, size, next_stage
FROM entries e JOIN (VALUES ('raw', 'extracted'), ('extracted', 'parsed')) steps(stage, next_stage) USING (stage)
WHERE NOT EXISTS (SELECT 1 FROM entries t WHERE t.stage = next_stage AND t.file_name = e.file_name)
