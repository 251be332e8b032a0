SELECT s.* EXCLUDE (raw_value, sa, da, software_version)
FROM signal_values s JOIN {{named_entries}} USING (file_name)
WHERE stage = 'parsed' AND file_name NOT IN (SELECT file_name FROM published_metrics)
