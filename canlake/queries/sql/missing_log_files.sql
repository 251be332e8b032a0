WITH logs AS (
    SELECT DISTINCT file_name, mac, start_second, try_cast(file_name[-13:-9] AS INTEGER) AS counter
    FROM {{named_entries}} JOIN {{name_parts}} USING (file_name)
    WHERE stage = 'raw' AND start_second IS NOT NULL
      AND regexp_full_match(file_name, 'Logger_?[0-9a-f-]+_\d{4}-\d\d-\d\d_\d{6}_\d{5}_can\.asc')
)
SELECT file_name, mac, lag(file_name) OVER w AS previous_file, counter - lag(counter) OVER w - 1 AS missing_files
FROM logs
WINDOW w AS (PARTITION BY mac ORDER BY start_second, counter, file_name)
QUALIFY missing_files > 0 AND start_second - lag(start_second) OVER w <= 3600
