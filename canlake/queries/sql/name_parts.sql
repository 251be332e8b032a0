-- Logger and start of every file name that occurs in any store.
WITH names AS (
    SELECT file_name FROM {{named_entries}}
    UNION SELECT file_name FROM {{named_lines}}
    UNION SELECT file_name FROM can_frames
    UNION SELECT file_name FROM diagnostic_frames
    UNION SELECT file_name FROM signal_values
), stamped AS (
    SELECT file_name,
           regexp_extract(file_name, '_(\d{4}-\d\d-\d\d_\d{6})_', 1) AS first_stamp,
           regexp_extract(file_name, '.*_(\d{4}-\d\d-\d\d_\d{6})', 1) AS last_stamp
    FROM names
)
SELECT file_name,
       regexp_extract(file_name, 'Logger_?([0-9a-f-]+)_', 1) AS mac,
       if(first_stamp >= '0001', epoch(try_strptime(first_stamp, '%Y-%m-%d_%H%M%S'))::BIGINT, NULL) AS start_second,
       if(last_stamp >= '0001', epoch(try_strptime(last_stamp, '%Y-%m-%d_%H%M%S'))::BIGINT, NULL) AS last_second,
       coalesce(start_second, 0) AS log_ts
FROM stamped
