-- All columns but ingest_ts, which is the time of the run.
SELECT project_name, data_year, file_name, mac AS mac_address, to_timestamp(start_second) AS log_ts,
       size AS file_size, 'extract' AS failure_type
FROM (SELECT DISTINCT path, file_name FROM {{named_lines}})
JOIN {{named_entries}} USING (file_name)
JOIN {{name_parts}} USING (file_name)
WHERE stage = 'raw' AND file_name NOT IN (SELECT file_name FROM {{file_clock_offsets}})
