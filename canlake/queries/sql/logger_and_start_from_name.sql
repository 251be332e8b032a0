SELECT path, file_name, mac, log_ts
FROM {{named_entries}} JOIN {{name_parts}} USING (file_name)
WHERE stage = 'raw'
